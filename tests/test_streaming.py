"""Incremental jobs: the result after all files arrive, with a restart in between,
equals the batch job on the same rows."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from quarry.plans import catalog, rates
from quarry.sources.tables import read_table
from quarry.streaming import tickets as ticket_stream
from quarry.streaming import volumes as volume_stream

from comparing import as_bag


def _arrivals(df, order, parts, tmp_path, name):
    """Write ``df`` as ``parts`` files in ``order`` with increasing modification times."""
    staging = str(tmp_path / f"{name}-staging")
    df.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.startswith("part-"))
    source = tmp_path / f"{name}-source"
    source.mkdir()
    return [os.path.join(staging, f) for f in files], str(source)


def _deliver(files, source, first):
    t0 = time.time() - 5_000
    for i, f in enumerate(files):
        target = os.path.join(source, f"{first + i:05d}.parquet")
        os.replace(f, target)
        os.utime(target, (t0 + first + i, t0 + first + i))


def _two_runs(files, source, run):
    half = len(files) // 2
    _deliver(files[:half], source, 0)
    run()
    run()  # a restart with nothing new changes nothing
    _deliver(files[half:], source, half)
    run()


def test_ticket_report_stream_equals_batch(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    tickets, cities = read_table(spark, folder, "tickets"), read_table(spark, folder, "cities")
    files, source = _arrivals(tickets, ["loaded_at"], 5, tmp_path, "tickets")
    ckpt, counts = str(tmp_path / "ckpt"), str(tmp_path / "counts")
    _two_runs(files, source, lambda: ticket_stream.update_ticket_counts(spark, source, ckpt, counts))
    streamed = ticket_stream.current_report(spark, counts, cities)
    assert as_bag(streamed.collect()) == as_bag(rates.monthly_rate_report(tickets, cities).collect())


def test_volume_import_stream_appends_each_item_once(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    volumes, books = read_table(spark, folder, "volumes"), read_table(spark, folder, "books")
    files, source = _arrivals(volumes, ["fetched_at", "response_id"], 4, tmp_path, "volumes")
    ckpt, appended = str(tmp_path / "ckpt"), str(tmp_path / "appended")
    _two_runs(files, source, lambda: volume_stream.stream_volume_import(
        spark, source, ckpt, books, appended))
    got = volume_stream.catalog_rows(spark, books, appended).where(
        F.col("id") > books.agg(F.max("id")).first()[0])
    cat = str(tmp_path / "catalog")
    books.write.parquet(cat)
    batch = catalog.volume_import(spark, folder, cat)
    assert got.count() == batch.count()
    assert got.select("id").distinct().count() == got.count()
    assert as_bag(got.drop("id").collect()) == as_bag(batch.drop("id").collect())
