"""Operators over per-entity series ordered by a period column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unsigned_change(cur: Column, prev: Column) -> Column:
    """``100 * (1 - smaller / larger)``: NULL without a previous value, 0 when equal.

    ``least``/``greatest`` skip NULLs, so the missing previous value is tested
    first; a zero larger value gives NULL instead of a division error.
    """
    return (F.when(prev.isNull() | cur.isNull(), F.lit(None).cast("double"))
             .when(cur == prev, F.lit(0.0))
             .otherwise(100.0 * (1.0 - F.try_divide(F.least(cur, prev).cast("double"),
                                                     F.greatest(cur, prev).cast("double")))))


def period_difference(df: DataFrame, key: str, period: str, value: str,
                      out: str = "diff_pct", prev_period: str | None = None) -> DataFrame:
    """Unsigned relative change of ``value`` against the entity's previous observed period.

    Periods are ordered within each ``key``; missing periods are skipped, not
    filled.  The window is partitioned by ``key``, so each entity's series is
    sorted in one task; series here are one row per entity and period (already
    aggregated), which keeps them short.
    """
    w = Window.partitionBy(key).orderBy(period)
    prev = F.lag(value).over(w)
    df = df.withColumn("__prev", prev)
    if prev_period:
        df = df.withColumn(prev_period, F.lag(period).over(w))
    return df.withColumn(out, unsigned_change(F.col(value), F.col("__prev"))).drop("__prev")
