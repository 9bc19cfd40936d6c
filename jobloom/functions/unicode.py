"""Unicode normalisation, which Spark SQL has no built-in function for.

It runs as an Arrow-batched pandas UDF: whole column batches cross to Python
once, and pandas normalises them with the standard ``unicodedata`` tables.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each value; NULL stays NULL."""
    return text.str.normalize("NFC")


def nfc_lower(c: str | Column) -> Column:
    """NFC form, lower-cased, so composed and decomposed accents and case compare equal."""
    return F.lower(nfc(F.col(c) if isinstance(c, str) else c))
