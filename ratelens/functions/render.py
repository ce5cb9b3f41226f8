"""Rendering numbers in report lines."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _shortest(values: pd.Series) -> pd.Series:
    def one(v):
        if v is None or (isinstance(v, float) and np.isnan(v)):
            return None if v is None else "NaN"
        if np.isinf(v):
            return "Infinity" if v > 0 else "-Infinity"
        return np.format_float_positional(v, unique=True, trim="0")

    return values.map(one)


_shortest_udf = F.pandas_udf(_shortest, T.StringType())


def shortest_decimal(col: str | Column) -> Column:
    """A double as the shortest plain decimal that reads back to the same value.

    At least one digit follows the point ('4.5', '5.0', '0.0002'); non-finite
    values are 'NaN', 'Infinity' and '-Infinity'. Report lines hold a handful
    of values, so this runs as a small Arrow-batched helper.
    """
    return _shortest_udf(F.col(col) if isinstance(col, str) else col)
