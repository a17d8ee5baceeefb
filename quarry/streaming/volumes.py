"""Import stored search responses into the book catalog as they are stored.

Each micro-batch flattens its responses' items and appends them under ids that
continue after the highest id stored before that batch.  The base catalog's
highest id is read once when the stream starts; each batch then records its
own high-water mark (one row), so later batches never rescan the catalog.
Because the start id depends only on earlier batches, a replayed batch gets
the same ids and overwrites its own folder: every item is appended exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.books import volume_book_rows
from quarry.plans.catalog import number_rows
from quarry.sources.tables import BOOKS, VOLUMES
from quarry.sources.volumes import read_volumes
from quarry.streaming.common import (file_stream, high_water, read_batches, record_high_water,
                                     run_until_caught_up, write_batch)

ORDER = ["fetched_at", "response_id", "pos"]


def catalog_rows(spark: SparkSession, base: DataFrame, appended_path: str,
                 before: int | None = None) -> DataFrame:
    """The catalog: the base table plus every appended batch (before one, if given)."""
    added = read_batches(spark, appended_path, BOOKS, before).drop("batch_id")
    return base.select(*[f.name for f in BOOKS.fields]).unionByName(added)


def stream_volume_import(spark: SparkSession, source_dir: str, checkpoint: str, base: DataFrame,
                         appended_path: str, files_per_batch: int = 1) -> None:
    """Append the items of newly stored responses to the catalog.

    High-water marks live next to the appended rows, in ``appended_path``_marks.
    """
    responses = file_stream(spark, source_dir, VOLUMES, files_per_batch)
    base_high = int(base.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    marks = appended_path.rstrip("/") + "_marks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = high_water(spark, marks, batch_id, base_high) + 1
        rows = volume_book_rows(read_volumes(batch), ORDER)
        new = number_rows(rows, ORDER, start).select(*[f.name for f in BOOKS.fields]).cache()
        write_batch(new, appended_path, batch_id)
        record_high_water(spark, marks, batch_id, start - 1 + new.count())
        new.unpersist()

    run_until_caught_up(responses, checkpoint, handle)
