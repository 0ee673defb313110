"""forumlens: whole-table analytics for a Q&A forum on Apache Spark.

The forum stores users, questions, follows, likes and threaded replies. Every
operation in this package takes DataFrames and returns a lazy DataFrame, so a
lookup for one key and the same lookup for every key in a table share one plan.
"""

__version__ = "0.1.0"
