"""Typed workbook values as text."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# Functions of this module run in Python workers; ship them by value so the workers do not need
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def shortest_decimal(values: pd.Series) -> pd.Series:
    """Shortest decimal that reads back as the same double (Java's own printing is not always shortest)."""
    return values.map(lambda v: None if pd.isna(v) else repr(float(v)))
