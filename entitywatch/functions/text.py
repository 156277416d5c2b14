"""Name normalization for duplicate detection.

Unicode NFC and full case folding have no built-in Spark expression, so the
one-line per-value step runs as an Arrow-batched pandas UDF; white space is
collapsed and trimmed with JVM expressions around it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _nfc_casefold(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).casefold())


def normalize_name(name: Column) -> Column:
    """NFC, then full case folding, then runs of white space as one space, trimmed."""
    folded = _nfc_casefold(name)
    return F.regexp_replace(F.regexp_replace(folded, r"(?U)\s+", " "), r"^ | $", "")
