"""Ready-made jobs over a folder of forum tables.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``), reads what it needs with the declared schemas
and returns the result as a lazy DataFrame.  Jobs whose operator takes a list
of keys look up the keys the save batches name, so the work grows with the
data and includes keys that match nothing.
"""
