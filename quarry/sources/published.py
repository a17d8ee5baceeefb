"""Partitioned tables whose changed partitions appear all at once.

Spark's dynamic partition overwrite deletes a partition before it moves the new
files in, so a job that stops in between loses rows.  Here every load writes its
partitions into a folder of its own, next to the files in use.  A small manifest
then names the folder of each partition; readers follow the newest finished
one.  Until it is finished they see the table as it was, and a load that stopped
can be run again.

    {table}/load=.../{column}={value}/part-*.parquet
    {table}/manifest/v=N/
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.workspace import versions

ENTRY = "value string, folder string, rows bigint"


def manifest(spark: SparkSession, table: str) -> dict[str, tuple[str, int]]:
    """(folder, rows) of every partition value, as text; empty for a table not published yet."""
    finished = versions(spark, f"{table}/manifest")
    if not finished:
        return {}
    entries = spark.read.schema(ENTRY).parquet(f"{table}/manifest/v={finished[-1]}").collect()
    return {e["value"]: (e["folder"], e["rows"]) for e in entries}


def read_published(spark: SparkSession, table: str, schema: T.StructType, column: str,
                   values: set[str] | None = None) -> DataFrame:
    """The table's rows, or those of the partitions in ``values``."""
    paths = [f"{table}/{folder}/{column}={value}" for value, (folder, _) in manifest(spark, table).items()
             if values is None or value in values]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*paths).select(*schema.names)


def stage(rows: DataFrame, table: str, column: str) -> dict[str, tuple[str, int]]:
    """Write ``rows`` next to the table's files and return their manifest entries; readers see no change.

    ``column`` holds dates, numbers or plain words, never NULL.
    """
    folder = f"load={uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(column).parquet(f"{table}/{folder}")
    written = rows.sparkSession.read.schema(rows.schema).parquet(f"{table}/{folder}")
    return {r["value"]: (folder, r["count"])
            for r in written.groupBy(F.col(column).cast("string").alias("value")).count().collect()}


def publish(spark: SparkSession, table: str, staged: dict[str, tuple[str, int]]) -> None:
    """Put staged partitions in place of those with the same values, all at once; others keep their files."""
    entries = [(value, *entry) for value, entry in sorted((manifest(spark, table) | staged).items())]
    number = max([0, *versions(spark, f"{table}/manifest", unfinished=True)]) + 1
    spark.createDataFrame(entries, ENTRY).coalesce(1).write.parquet(f"{table}/manifest/v={number}")
