"""Missing values.

Tick files mark a missing value with NaN. Spark treats NaN as a number greater than every
other and lets it poison sums and averages, so it is turned into NULL on read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NULL where the value is NaN, otherwise the value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))
