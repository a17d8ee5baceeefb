"""Positions in a global order without sorting everything in one task.

A global ``row_number()`` window has no partition key, so Spark moves every row
into a single task.  Here the rows are range-partitioned on the order columns
(Spark samples the keys to pick balanced boundaries, so a hot value of the
first column still spreads when later columns differ), sorted inside each
partition, and numbered locally; a tiny table of per-partition counts, one row
per partition, supplies the offsets.

The local numbers and partition ids are materialized with a reliable
checkpoint before they are counted.  Otherwise the counting and the numbering
would be two evaluations of the range shuffle, and adaptive execution may
coalesce its partitions differently in each (their row widths differ), so the
offsets would not line up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition number in the low 33 bits


def _parts(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(int(conf), 1)


def with_row_index(df: DataFrame, order: list[str | Column], out: str = "idx", start: int = 0,
                   partitions: int | None = None) -> DataFrame:
    """Add ``out``: consecutive integers from ``start`` in the order of ``order``.

    ``order`` should be unique per row (add a key as a last tie-breaker) so the
    numbering is the same on every evaluation, also when lost tasks are re-run.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = cut_lineage(df.repartitionByRange(_parts(df, partitions), *order_cols)
                           .sortWithinPartitions(*order_cols)
                           .withColumn("__pid", F.spark_partition_id())
                           .withColumn("__local", F.monotonically_increasing_id()
                                       .bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    numbered = ranged.join(F.broadcast(offsets), "__pid")
    return (numbered.withColumn(out, F.lit(start) + F.col("__off") + F.col("__local"))
                    .drop("__pid", "__local", "__off"))


def dense_codes(df: DataFrame, column: str, order: str, out: str, start: int = 1) -> DataFrame:
    """Add ``out``: dense codes of ``column`` from ``start`` in order of first appearance.

    A value's first appearance is its smallest ``order``.  The per-value minimum
    comes from a partially aggregated group-by, the codes from a row index over
    those distinct values, and they are joined back on ``column``.
    """
    first = df.groupBy(column).agg(F.min(order).alias("__first"))
    coded = with_row_index(first, ["__first", column], out=out, start=start).drop("__first")
    return df.join(coded, column, "left")


def rank_in_groups(df: DataFrame, group: str | list[str], order: list[str | Column], out: str = "rank",
                   size: str | None = None) -> DataFrame:
    """Add ``out``: position from 1 of each row within its group (one or more columns), in ``order``.

    ``order`` should make rows unique within a group.  Rows are numbered in
    (group, order) by the range-partitioned row index, which spreads a hot group
    over many tasks; the rank is the row's number minus the group's first one.
    NULL is a group of its own.  ``size`` names a column for the group's row count.
    """
    keys = [group] if isinstance(group, str) else group
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    idx = with_row_index(df, [F.col(k) for k in keys] + order_cols, out="__gpos")
    groups = idx.groupBy(*(F.col(k).alias(f"__group{i}") for i, k in enumerate(keys))).agg(
        F.min("__gpos").alias("__first"), F.count(F.lit(1)).alias("__size"))
    ranked = idx.join(groups, [F.col(k).eqNullSafe(F.col(f"__group{i}")) for i, k in enumerate(keys)])
    return ranked.select(*df.columns, (F.col("__gpos") - F.col("__first") + 1).cast("int").alias(out),
                         *([F.col("__size").alias(size)] if size else []))


def grouped_prefix_sum(df: DataFrame, group: str, order: list[str | Column], value: str,
                       out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group before this one.

    Rows are range-partitioned on (group, order), so a group larger than a task
    spans several partitions.  Running sums are taken inside each partition
    (windows bounded by the partition's size), and each (partition, group)
    adds the totals of the same group in earlier partitions, computed over a
    table with one row per partition and group.  ``order`` must be unique
    within a group.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = cut_lineage(df.repartitionByRange(_parts(df, partitions), F.col(group), *order_cols)
                           .withColumn("__pid", F.spark_partition_id()))
    inside = Window.partitionBy("__pid", group).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("__run", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    totals = ranged.groupBy("__pid", F.col(group).alias("__group")).agg(F.sum(value).alias("__tot"))
    earlier = Window.partitionBy("__group").orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(F.col("__pid").alias("__part"), "__group",
                          F.coalesce(F.sum("__tot").over(earlier), F.lit(0)).alias("__carry"))
    joined = local.join(carry, (F.col("__pid") == F.col("__part")) & F.col(group).eqNullSafe(F.col("__group")))
    return joined.select(*df.columns, (F.col("__carry") + F.col("__run")).alias(out))
