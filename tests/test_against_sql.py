"""Every query that SQL can state exactly, compared with its DuckDB statement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import catalog
from quarry.sources.tables import read_table
from quarry.workspace import fresh_dir

from comparing import assert_same, duck


def _catalog_copy(spark, folder):
    path = fresh_dir(spark, "books")
    read_table(spark, folder, "books").write.parquet(path)
    return path


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_imports_append_after_the_highest_id(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duck(folder)
    path = _catalog_copy(spark, folder)
    assert_same(catalog.volume_import(spark, folder, path), con, catalog.VOLUME_IMPORT_SQL)
    highest = spark.read.parquet(path).agg(F.max("id")).first()[0]
    size = spark.read.parquet(path).count()
    appended = catalog.book_entry_import(spark, folder, path)
    ids = sorted(r.id for r in appended.select("id").collect())
    assert ids == list(range(highest + 1, highest + 1 + len(ids)))
    assert spark.read.parquet(path).count() == size + len(ids)
    fresh = _catalog_copy(spark, folder)
    assert_same(catalog.book_entry_import(spark, folder, fresh), con, catalog.BOOK_ENTRY_IMPORT_SQL)


SEED_SQL = catalog.VOLUME_IMPORT_SQL.replace(
    "(SELECT coalesce(max(id), 0) FROM books) + ", "").replace(
    "title, authors, published_date, industry_identifiers, page_count, image_links, language FROM b",
    "title, authors, published_date, industry_identifiers, page_count, image_links, language FROM b "
    "WHERE search_terms = 'hobbit'")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_catalog_seed_creates_once(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    path = fresh_dir(spark, "seeded")
    # Ids restart at 1 and only the seed search's items are stored.
    first = catalog.book_catalog_seed(spark, folder, path)
    assert_same(first, duck(folder), SEED_SQL)
    again = catalog.book_catalog_seed(spark, folder, path)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
