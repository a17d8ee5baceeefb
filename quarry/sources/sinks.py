"""Writers for job results: catalog tables, JDBC tables, JSON and text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def save_new_table(df: DataFrame, table: str, path: str, partition_by: list[str] | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Create catalog table ``table`` stored at ``path``; fail if it already exists.

    Returns the table as written, so callers read the stored rows instead of
    recomputing the plan.
    """
    writer = df.write.format(fmt).mode("errorifexists").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "error") -> None:
    """Write ``df`` to a database table over JDBC; by default fail if it exists.

    ``properties`` carries user, password and the JDBC ``driver`` class name.
    """
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties)


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON-lines files into the new folder ``path``.

    NULL fields are written as JSON null so every record carries every key.
    Returns one row per record, ``json``, read back from the files written.
    """
    (df.write.mode("errorifexists")
       .option("ignoreNullFields", False)
       .json(path))
    return df.sparkSession.read.text(path).select(F.col("value").alias("json"))


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row from ``column`` into the new folder ``path``."""
    df.select(column).write.mode("errorifexists").text(path)
