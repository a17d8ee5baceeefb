"""CSV files kept as lines, each file read by the column names of its own header.

Spark's CSV reader applies one schema by position, so files whose columns are
in another order would land in the wrong columns.  Here every line is split by
built-in expressions and its fields are looked up by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field with the comma before it: quoted with "" for a quote, plain, or empty.
FIELD = r',(?:"[^"]*(?:""[^"]*)*"|[^",][^,]*|)'


def split_fields(line: Column) -> Column:
    """The fields of a CSV line as an array of text; NULL when a quoted field does not end before a comma.

    Only a field that starts with a double quote is quoted; it may hold commas,
    and "" for one quote.  Backslashes are plain text.
    """
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(0))
    plain = F.transform(found, lambda f: F.when(
        f.startswith(',"'), F.replace(F.substr(f, F.lit(3), F.length(f) - 3), F.lit('""'), F.lit('"')))
        .otherwise(F.substr(f, F.lit(2))))
    # Text that no field covers follows a quote that is not closed.
    return F.when(F.length(F.array_join(found, "")) == F.length(line) + 1, plain)


def read_csv_lines(lines: DataFrame, columns: dict[str, str], file: str, order: str, value: str) -> DataFrame:
    """Every line after its file's header, with one text column per entry of ``columns`` and ``reason``.

    ``columns`` maps column names to header names.  A file's header is its line
    with the smallest ``order``; its names may come in any order, others are
    ignored and missing ones give NULL, as do empty fields.  ``reason`` tells
    why a line cannot be read (its columns are then NULL) and is NULL for good
    lines.  Other columns of ``lines`` stay.
    """
    names = split_fields(F.col("__header"))
    headers = (lines.groupBy(F.col(file).alias("__file"))
                    .agg(F.min(order).alias("__first"), F.min_by(value, order).alias("__header"))
                    .select("__file", "__first", F.size(names).alias("__width"),
                            F.struct(*(F.array_position(names, h).cast("int").alias(c) for c, h in columns.items()))
                            .alias("__at")))
    split = (lines.join(headers, F.col(file).eqNullSafe(F.col("__file"))).where(F.col(order) != F.col("__first"))
                  .withColumn("__fields", split_fields(F.col(value))))
    reason = (F.when(F.col(value).isNull() | (F.col(value) == ""), "empty line")
               .when(F.col("__width").isNull() | (F.col("__width") < 0), "unreadable header")
               .when(F.col("__fields").isNull(), "unclosed quote")
               .when(F.size("__fields") < F.col("__width"), "too few fields")
               .when(F.size("__fields") > F.col("__width"), "too many fields"))
    field = lambda c: F.get("__fields", F.col(f"__at.{c}") - 1)
    split = split.withColumn("reason", reason)
    return split.select(*lines.columns, "reason", *(
        F.when(F.col("reason").isNull() & (field(c) != ""), field(c)).alias(c) for c in columns))
