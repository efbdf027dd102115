"""Number formats of the text exchange files.

Numbers are written as the shortest decimal that reads back to the same value
(of the column's own precision), without an exponent, and whole numbers keep a
trailing ``.0``. Spark's own cast may use an exponent, so these run as
vectorised Pandas UDFs over Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _shortest(values: np.ndarray) -> list[str]:
    return [np.format_float_positional(v, unique=True, trim="0") for v in values]


@pandas_udf(T.StringType())
def shortest_float(values: pd.Series) -> pd.Series:
    """Shortest positional decimal of a 32-bit float column."""
    arr = values.to_numpy(dtype=np.float32, na_value=np.nan)
    return pd.Series(_shortest(arr), index=values.index)


@pandas_udf(T.StringType())
def shortest_doubles_line(values: pd.Series) -> pd.Series:
    """The entries of an array<double> as shortest decimals, each followed by a space."""
    out = []
    for arr in values:
        out.append("".join(s + " " for s in _shortest(np.asarray(arr, dtype=np.float64))))
    return pd.Series(out, index=values.index)


def byte_hex(descriptor: str | Column) -> Column:
    """Two lower-case hex digits per signed byte, the byte plus 128."""
    c = F.col(descriptor) if isinstance(descriptor, str) else descriptor
    return F.array_join(F.transform(c, lambda v: F.lpad(F.lower(F.hex(v.cast("int") + 128)), 2, "0")), "")
