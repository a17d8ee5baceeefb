"""Shared pieces of the incremental jobs.

Each job reads its input folder as a file stream, processes micro-batches with
``foreachBatch`` and writes every batch's output to its own folder
``batch_id=N`` with overwrite.  Spark's checkpoint fixes which files belong to
batch N, so a batch replayed after a crash rewrites exactly the same folder:
every input row lands in the output exactly once, across restarts too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` in arrival order, a few files per batch."""
    return (spark.readStream.schema(schema)
                 .option("maxFilesPerTrigger", files_per_batch)
                 .parquet(source_dir))


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        handle: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Process everything that has arrived, then stop; progress is kept in ``checkpoint``."""
    query = (stream.writeStream.outputMode(output_mode)
                   .option("checkpointLocation", checkpoint)
                   .foreachBatch(handle)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's output under ``path/batch_id=N``, replacing a partial earlier try."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """All stored batch outputs (with ``batch_id``), optionally only those before a batch."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], full)
    return df if before is None else df.where(F.col("batch_id") < before)


MARKS = T.StructType([T.StructField("high", T.LongType())])


def high_water(spark: SparkSession, marks_path: str, batch_id: int, floor: int) -> int:
    """Highest id handed out before ``batch_id``: the largest stored mark, else ``floor``."""
    marks = read_batches(spark, marks_path, MARKS, before=batch_id)
    top = marks.agg(F.max("high")).first()[0]
    return max(floor, top) if top is not None else floor


def record_high_water(spark: SparkSession, marks_path: str, batch_id: int, high: int) -> None:
    """Store the highest id handed out up to and including ``batch_id`` (one row)."""
    write_batch(spark.createDataFrame([(int(high),)], MARKS), marks_path, batch_id)
