"""Ingest uploads into the image catalog continuously as files arrive.

Upload records (path, modified_at, length, content) stream in; each batch
numbers its uploads after the highest id known before the batch, stores their
bytes under '{id}_{name}' and records the new catalog rows in its own batch
folder, plus a one-row high-water mark so later batches need not rescan the
catalog.  A replayed batch recomputes the same ids and rewrites the same files
and folder, so no upload is stored or numbered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.images import CATALOG_PREFIX, INGESTED, assign_ids, list_images, with_content
from quarry.sources.files import store_files
from quarry.sources.gallery import catalog_files
from quarry.sources.tables import IMAGES
from quarry.streaming.common import (MARKS, file_stream, high_water, read_batches, record_high_water,
                                     run_until_caught_up, write_batch)
from quarry.workspace import cut_lineage

def stream_image_ingest(spark: SparkSession, uploads_dir: str, checkpoint: str, listing: DataFrame,
                        ingested_path: str, storage_prefix: str,
                        catalog_prefix: str = CATALOG_PREFIX, files_per_batch: int = 1) -> None:
    """Ingest newly arrived upload records against the starting catalog in ``listing``."""
    start_catalog = list_images(catalog_files(listing, catalog_prefix))
    uploads = file_stream(spark, uploads_dir, IMAGES, files_per_batch)
    marks = ingested_path.rstrip("/") + "_marks"
    # The starting id is stored once, as the mark before batch 0: later listings hold the stored files too.
    if read_batches(spark, marks, MARKS, before=0).isEmpty():
        record_high_water(spark, marks, -1, start_catalog.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = high_water(spark, marks, batch_id, 0) + 1
        new = cut_lineage(assign_ids(batch, start, catalog_prefix))
        physical = with_content(new, batch).select(
            F.concat(F.lit(storage_prefix), F.substring_index("path", "/", -1)).alias("path"), "content")
        store_files(physical).write.format("noop").mode("overwrite").save()
        write_batch(new, ingested_path, batch_id)
        record_high_water(spark, marks, batch_id, start - 1 + new.count())

    run_until_caught_up(uploads, checkpoint, handle)


def current_catalog(spark: SparkSession, listing: DataFrame, ingested_path: str,
                    catalog_prefix: str = CATALOG_PREFIX) -> DataFrame:
    """Starting catalog plus every upload ingested so far: id, name, path."""
    added = read_batches(spark, ingested_path, INGESTED).select("id", "name", "path")
    start = list_images(catalog_files(listing, catalog_prefix).join(added.select("path"), "path", "left_anti"))
    return start.unionByName(added)
