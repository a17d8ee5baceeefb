"""Feature-vector expressions over array<double> columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def zero_filled(col: str | Column) -> Column:
    """A double feature with NULL and NaN read as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0))


def assemble(columns: list[str]) -> Column:
    """The named columns as one array<double>, NULL and NaN read as 0."""
    return F.array(*[zero_filled(c) for c in columns])


def l2_norm(vec: Column) -> Column:
    """Euclidean length of a vector column."""
    return F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(vec: Column) -> Column:
    """Scale a vector to unit Euclidean length; an all-zero vector stays zero.

    For a vector built by an expression prefer ``with_unit_length``: inside the
    element lambda this form re-evaluates ``vec`` and its norm per element.
    """
    norm = l2_norm(vec)
    return F.transform(vec, lambda x: F.when(norm > 0, x / norm).otherwise(F.lit(0.0)))


def with_unit_length(df: DataFrame, column: str) -> DataFrame:
    """Replace the vector ``column`` by its unit-length version (all-zero rows stay zero).

    The norm is computed once per row as its own column, and the element lambda
    only reads column values.
    """
    norm = F.col("__norm")
    return (df.withColumn("__norm", l2_norm(F.col(column)))
              .withColumn(column, F.transform(column, lambda x: F.when(norm > 0, x / norm)
                                              .otherwise(F.lit(0.0))))
              .drop("__norm"))


def dot(vec: Column, coefficients: list[float]) -> Column:
    """Dot product of a vector column with a fixed coefficient list."""
    coef = F.array(*[F.lit(float(c)) for c in coefficients])
    return F.aggregate(F.zip_with(vec, coef, lambda x, w: x * w), F.lit(0.0),
                       lambda acc, y: acc + y)


def subtract(a: Column, b: Column) -> Column:
    """Element-wise difference of two vector columns."""
    return F.zip_with(a, b, lambda x, y: x - y)
