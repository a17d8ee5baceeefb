"""Join helpers: lookups against dimensions, which Spark broadcasts when their measured size allows it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup_replace(df: DataFrame, column: str, lookup: DataFrame, key: str, value: str,
                   out: str) -> DataFrame:
    """Replace codes in ``column`` by ``lookup``'s value; unmatched codes stay as they are."""
    lk = lookup.select(F.col(key).alias("__k"), F.col(value).alias("__v"))
    joined = df.join(lk, F.col(column) == F.col("__k"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__v"), F.col(column))).drop("__k", "__v")


def latest_per_key(df: DataFrame, key: str, order: list[Column | str]) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order`` (NULLs lowest).

    Uses ``max_by`` over a struct of the whole row, which aggregates partially:
    every map task reduces a hot key to one row before the shuffle.
    """
    cols = df.columns
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), ordering).alias("__row"))
    return picked.select("__row.*")


def keep_known_keys(df: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` exists in ``dim`` (a semi-join; NULL keys drop out)."""
    right = dim.select(F.col(dim_key or key).alias("__k")).distinct()
    return df.join(right, F.col(key) == F.col("__k"), "left_semi")


def per_capita(counts: DataFrame, populations: DataFrame, key: str, count: str = "n",
               population: str = "population", out: str = "rate") -> DataFrame:
    """Counts divided by the entity's population (inner join); NULL when the population is 0."""
    joined = counts.join(populations, key)
    return joined.withColumn(out, F.try_divide(F.col(count).cast("double"),
                                               F.col(population).cast("double")))


def build_lookup(df: DataFrame, key: str, value: str, order: str | None = None) -> DataFrame:
    """One value per non-NULL key: the value of the key's last row by ``order``.

    Without an order the greatest value is kept, so the result never depends
    on how rows are partitioned.  Partial aggregation keeps a hot key cheap.
    """
    rows = df.where(F.col(key).isNotNull())
    pick = F.max_by(value, order) if order else F.max(value)
    return rows.groupBy(key).agg(pick.alias(value))
