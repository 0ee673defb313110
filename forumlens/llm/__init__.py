"""Preparing text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame.  A document table has at
least ``doc_id`` and ``text``; other columns pass through or are ignored.
"""
