"""Typed reading and writing of the forum tables and their batches."""
