"""Text folding for name comparison.

The folded form of a name is its Unicode NFC form, without leading and
trailing white space, lower-cased with the Unicode default case mapping.
Spark SQL has no Unicode normalisation function, so folding is a vectorised
pandas UDF over Arrow batches; it is a per-value helper with no state.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_text(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(StringType())
def _fold(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def folded(column: str | Column) -> Column:
    return _fold(F.col(column) if isinstance(column, str) else column)
