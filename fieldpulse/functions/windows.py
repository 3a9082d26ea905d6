"""Event-time window columns.

Windows are Spark's ``window`` buckets: half-open ``[start, end)``, aligned to
1970-01-01 00:00 UTC, and only windows holding a row produce output. Only fixed
durations are accepted; a week is seven days from the epoch, so weeks start on
Thursday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_of(ts: str | Column, size: str, slide: str | None = None) -> Column:
    """Tumbling (or sliding, when ``slide`` is given) window of a time column."""
    column = F.col(ts) if isinstance(ts, str) else ts
    if slide is None:
        return F.window(column, size)
    return F.window(column, size, slide)


def flatten_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace the window struct with ``windowStart`` and ``windowEnd`` columns.

    The two bounds go first, the other columns follow in their order.
    """
    rest = [c for c in df.columns if c != window_col]
    return df.select(
        F.col(f"{window_col}.start").alias("windowStart"),
        F.col(f"{window_col}.end").alias("windowEnd"),
        *rest,
    )
