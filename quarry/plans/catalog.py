"""Book catalog jobs: import stored search responses and form entries, search,
list and export the catalog.

The catalog is a Parquet table of stored book rows (see ``quarry.functions.books``)
with an integer ``id``.  Imports append new files under consecutive ids that
continue after the current maximum; existing rows are never rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.books import (STORED_COLUMNS, entry_book_rows as _entry_rows,
                                    service_view, typed_books, volume_book_rows as _volume_rows)
from quarry.functions.text import contains_like
from quarry.operators.ordering import with_row_index
from quarry.sources.sinks import export_json
from quarry.sources.tables import BOOKS, read_table
from quarry.sources.volumes import read_volumes
from quarry.workspace import cut_lineage, fresh_dir, versions

# ---------------------------------------------------------------- operators


def search_volumes(volumes: DataFrame, value: str, field: str | None = None) -> DataFrame:
    """Parsed volumes whose title, author, publisher or subject contains ``value``.

    ``field`` narrows the match to 'title', 'author', 'publisher' or 'subject';
    None matches any of them.  Matching follows ``contains_like``.
    """
    tests = {
        "title": contains_like(F.col("title"), value),
        "publisher": contains_like(F.col("publisher"), value),
        "author": F.exists("authors", lambda a: contains_like(a, value)),
        "subject": F.exists("categories", lambda c: contains_like(c, value)),
    }
    if field is not None and field not in tests:
        raise ValueError(f"unknown search field {field!r}; use one of {sorted(tests)}")
    chosen = [tests[field]] if field else list(tests.values())
    cond = reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in chosen])
    return volumes.where(cond)


def next_id_start(catalog: DataFrame) -> int:
    """The id the next appended book gets: highest id + 1, or 1 for an empty catalog."""
    return int(catalog.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]) + 1


def number_rows(rows: DataFrame, order: list[str], start: int) -> DataFrame:
    """Stored rows with consecutive ids from ``start`` in ``order``."""
    numbered = with_row_index(rows, order, out="id", start=start)
    return numbered.select("id", *STORED_COLUMNS)


def append_books(rows: DataFrame, catalog_path: str) -> None:
    """Append stored book rows to the catalog table at ``catalog_path``."""
    rows.select(*[f.name for f in BOOKS.fields]).write.mode("append").parquet(catalog_path)


def read_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The stored catalog at ``catalog_path`` with its declared schema."""
    return spark.read.schema(BOOKS).parquet(catalog_path)


def import_volumes(spark: SparkSession, responses: DataFrame, catalog_path: str) -> DataFrame:
    """Append every item of the stored responses to the catalog; return the new rows.

    Nothing is de-duplicated.  Ids follow fetched_at, then response_id, then pos.
    """
    start = next_id_start(read_catalog(spark, catalog_path))
    rows = _volume_rows(read_volumes(responses), ["fetched_at", "response_id", "pos"])
    new = number_rows(rows, ["fetched_at", "response_id", "pos"], start)
    append_books(new, catalog_path)
    return read_catalog(spark, catalog_path).where(F.col("id") >= start)


def import_entries(spark: SparkSession, entries: DataFrame, catalog_path: str) -> DataFrame:
    """Append every form entry to the catalog; return the new rows.

    Forms submitted twice are both appended.  Ids follow submitted_at, then entry_id.
    """
    start = next_id_start(read_catalog(spark, catalog_path))
    rows = _entry_rows(entries, ["submitted_at", "entry_id"])
    new = number_rows(rows, ["submitted_at", "entry_id"], start)
    append_books(new, catalog_path)
    return read_catalog(spark, catalog_path).where(F.col("id") >= start)


def ensure_catalog(spark: SparkSession, catalog_path: str, responses: DataFrame,
                   seed_terms: str = "hobbit") -> DataFrame:
    """Create the catalog from responses for ``seed_terms`` unless it exists; return it.

    The write uses save mode 'ignore', so an existing catalog is left exactly as
    it is and a second run changes nothing.
    """
    seed = responses.where(F.col("search_terms") == seed_terms)
    rows = _volume_rows(read_volumes(seed), ["fetched_at", "response_id", "pos"])
    number_rows(rows, ["fetched_at", "response_id", "pos"], 1) \
        .select(*[f.name for f in BOOKS.fields]).write.mode("ignore").parquet(catalog_path)
    return read_catalog(spark, catalog_path)


def title_contains(books: DataFrame, keyword: str) -> DataFrame:
    """Books whose title contains ``keyword`` (ASCII case folding, LIKE wildcards)."""
    return books.where(contains_like(F.col("title"), keyword))


def keyword_search(books: DataFrame, keyword: str) -> DataFrame:
    """Books whose title, authors or language contains ``keyword``, each book once.

    One scan with the three tests ORed; no union or de-duplication needed.
    """
    cond = (contains_like(F.col("title"), keyword) | contains_like(F.col("authors"), keyword)
            | contains_like(F.col("language"), keyword))
    return books.where(F.coalesce(cond, F.lit(False)))


def keyword_search_bag(books: DataFrame, keyword: str) -> DataFrame:
    """One row per book and matching field (title, authors, language), as a union would give.

    Expressed as one scan that emits the matching field names and explodes them,
    instead of three scans of the table.
    """
    fields = F.filter(
        F.array(*[F.when(contains_like(F.col(c), keyword), F.lit(c)) for c in
                  ("title", "authors", "language")]),
        lambda x: x.isNotNull())
    return books.select("id", F.explode(fields).alias("field"), "title")


def books_by_date_range(books: DataFrame, start: str, stop: str) -> DataFrame:
    """Books with start <= published_date <= stop, compared as text."""
    return books.where(F.col("published_date").between(F.lit(start), F.lit(stop)))


# -------------------------------------------------------------------- jobs


def _volumes(spark, data_dir):
    """The stored catalog at ``catalog_path`` with its declared schema."""
    return read_table(spark, data_dir, "volumes")


def _books(spark, data_dir):
    return read_table(spark, data_dir, "books")


def volume_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per returned volume of every stored response."""
    v = read_volumes(_volumes(spark, data_dir))
    return v.select("response_id", "pos", "volume_id", "title", "authors", "publisher",
                    "published_date", "industry_identifiers", "page_count", "categories",
                    "image_links", "language")


def volume_book_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned volume flattened into the stored book format."""
    return _volume_rows(read_volumes(_volumes(spark, data_dir)), ["response_id", "pos"])


def volume_search(spark: SparkSession, data_dir: str, value: str = "river",
                  field: str | None = None) -> DataFrame:
    """Returned volumes matching a search value in title, author, publisher or subject."""
    hits = search_volumes(read_volumes(_volumes(spark, data_dir)), value, field)
    return hits.select("response_id", "pos", "volume_id", "title")


def volume_import(spark: SparkSession, data_dir: str, catalog_path: str) -> DataFrame:
    """Append all stored responses' items to the catalog at ``catalog_path``."""
    return import_volumes(spark, _volumes(spark, data_dir), catalog_path)


def book_catalog_seed(spark: SparkSession, data_dir: str, catalog_path: str | None = None) -> DataFrame:
    """Create and seed the catalog from 'hobbit' results only if it does not exist yet.

    Without ``catalog_path`` the catalog is the ``books`` table of ``data_dir``,
    which exists, so it is returned as it is.
    """
    path = catalog_path or f"{data_dir.rstrip('/')}/books.parquet"
    return ensure_catalog(spark, path, _volumes(spark, data_dir))


def entry_book_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form entries normalized into the stored book format."""
    return _entry_rows(read_table(spark, data_dir, "book_entries"), ["entry_id"])


def book_entry_import(spark: SparkSession, data_dir: str, catalog_path: str) -> DataFrame:
    """Append all form entries to the catalog at ``catalog_path``."""
    return import_entries(spark, read_table(spark, data_dir, "book_entries"), catalog_path)


def list_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog book in the service's output form, without ids."""
    return service_view(_books(spark, data_dir))


def books_title_contains(spark: SparkSession, data_dir: str, keyword: str = "GARDEN") -> DataFrame:
    """(id, title) of books whose title contains the keyword, default 'GARDEN'."""
    return title_contains(_books(spark, data_dir), keyword).select("id", "title")


def search_books(spark: SparkSession, data_dir: str, keyword: str = "EN") -> DataFrame:
    """Books whose title, authors or language contain the keyword (default 'EN'), each once, in
    the service's output form with ids."""
    return service_view(keyword_search(_books(spark, data_dir), keyword), keep_id=True)


def search_books_bag(spark: SparkSession, data_dir: str, keyword: str = "EN") -> DataFrame:
    """(id, field, title): one row per book and matching field among title, authors and language."""
    return keyword_search_bag(_books(spark, data_dir), keyword)


def books_by_date(spark: SparkSession, data_dir: str, start: str = "2005-01-01",
                  stop: str = "2005-12-31") -> DataFrame:
    """(id, title, publisherDate) of books published between start and stop, compared as text."""
    hits = books_by_date_range(_books(spark, data_dir), start, stop)
    return hits.select("id", "title", F.col("published_date").alias("publisherDate"))


def books_json_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the catalog as JSON lines in the service's output form; return the lines."""
    return export_json(service_view(_books(spark, data_dir)), path or fresh_dir(spark, "books_json"))


def catalog_deduplication(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each book once, under its oldest id, with its number of ``copies``.

    Books are the same when every stored column but the id is equal, byte for
    byte.  The cleaned catalog is written as the next version (folder v=N)
    under ``target``.
    """
    target = target or fresh_dir(spark, "clean_catalog")
    kept = cut_lineage(read_table(spark, data_dir, "books").groupBy(*STORED_COLUMNS)
                       .agg(F.min("id").alias("id"), F.count("*").alias("copies")).select(*BOOKS.names, "copies"))
    number = max([0, *versions(spark, target, unfinished=True)]) + 1
    kept.drop("copies").write.mode("errorifexists").parquet(f"{target}/v={number}")
    return kept


def catalog_migration(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every book with its authors, identifiers, links and languages as lists, written as a new table.

    The stored catalog stays as it is.
    """
    target = target or fresh_dir(spark, "typed_catalog")
    typed_books(read_table(spark, data_dir, "books")).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ----------------------------------------- the same results as SQL (DuckDB), for tests

_LOW = "translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _like(col: str, kw: str) -> str:
    return f"({_LOW.format(c=col)} LIKE '%{kw.lower()}%')"


LIST_BOOKS_SQL = """
SELECT title, authors, published_date AS publisherDate, industry_identifiers AS industryIdentifiers,
       page_count AS pageCount, image_links AS imageLinks, language FROM books
"""

BOOKS_TITLE_CONTAINS_SQL = f"SELECT id, title FROM books WHERE {_like('title', 'GARDEN')}"

SEARCH_BOOKS_SQL = f"""
SELECT id, title, authors, published_date AS publisherDate, industry_identifiers AS industryIdentifiers,
       page_count AS pageCount, image_links AS imageLinks, language FROM books
WHERE {_like('title', 'EN')} OR {_like('authors', 'EN')} OR {_like('language', 'EN')}
"""

SEARCH_BOOKS_BAG_SQL = " UNION ALL ".join(
    f"SELECT id, '{c}' AS field, title FROM books WHERE {_like(c, 'EN')}"
    for c in ("title", "authors", "language"))

BOOKS_BY_DATE_SQL = """
SELECT id, title, published_date AS publisherDate FROM books
WHERE published_date >= '2005-01-01' AND published_date <= '2005-12-31'
"""

_GOOD_ITEMS = """
WITH g AS (SELECT response_id, fetched_at, search_terms, body FROM volumes
           WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'),
i AS (SELECT response_id, fetched_at, search_terms,
             unnest(range(json_array_length(body, '$.items')::BIGINT)) AS pos, body FROM g),
v AS (SELECT response_id, fetched_at, search_terms, pos::INTEGER AS pos,
             json_extract_string(body, '$.items[' || pos || '].id') AS volume_id,
             json_extract(body, '$.items[' || pos || '].volumeInfo') AS vi FROM i)
"""

VOLUME_SEARCH_SQL = _GOOD_ITEMS + f"""
, t AS (SELECT response_id, pos, volume_id, json_extract_string(vi, '$.title') AS title,
        json_extract_string(vi, '$.publisher') AS publisher,
        CAST(json_extract(vi, '$.authors') AS VARCHAR[]) AS authors,
        CAST(json_extract(vi, '$.categories') AS VARCHAR[]) AS categories FROM v)
SELECT response_id, pos, volume_id, title FROM t
WHERE coalesce({_like('title', 'river')}, false) OR coalesce({_like('publisher', 'river')}, false)
   OR coalesce(len(list_filter(authors, lambda a: {_like('a', 'river')})) > 0, false)
   OR coalesce(len(list_filter(categories, lambda a: {_like('a', 'river')})) > 0, false)
"""

_BOOK_ROWS = """
SELECT response_id, pos, fetched_at, search_terms,
  coalesce(json_extract_string(vi, '$.title'), '') AS title,
  coalesce(array_to_string(list_transform(CAST(json_extract(vi, '$.authors') AS VARCHAR[]), lambda a: a || chr(10)), ';'), '') AS authors,
  coalesce(json_extract_string(vi, '$.publishedDate'), '') AS published_date,
  coalesce(array_to_string(list_transform(CAST(json_extract(vi, '$.industryIdentifiers') AS STRUCT(type VARCHAR, identifier VARCHAR)[]),
           lambda x: x.identifier || '(' || x.type || ')' || chr(10)), ';'), '') AS industry_identifiers,
  coalesce(CAST(json_extract(vi, '$.pageCount') AS INTEGER), 0) AS page_count,
  coalesce(array_to_string(list_transform(json_keys(vi, '$.imageLinks'),
           lambda k: json_extract_string(vi, '$.imageLinks."' || k || '"')), chr(10)), '') AS image_links,
  coalesce(json_extract_string(vi, '$.language'), '') AS language
FROM v
"""

VOLUME_BOOK_ROWS_SQL = _GOOD_ITEMS + ", b AS (" + _BOOK_ROWS + """)
SELECT response_id, pos, title, authors, published_date, industry_identifiers, page_count, image_links, language FROM b
"""

VOLUME_IMPORT_SQL = _GOOD_ITEMS + ", b AS (" + _BOOK_ROWS + """)
SELECT (SELECT coalesce(max(id), 0) FROM books) + row_number() OVER (ORDER BY fetched_at, response_id, pos) AS id,
       title, authors, published_date, industry_identifiers, page_count, image_links, language FROM b
"""

ENTRY_BOOK_ROWS_SQL = r"""
SELECT entry_id,
  coalesce(title, '') AS title,
  coalesce(array_to_string(string_split(authors, ';'), ';' || chr(10)), '') AS authors,
  coalesce(published_date, '') AS published_date,
  coalesce(array_to_string(list_transform(list_filter(string_split(industry_identifiers, ';'), lambda p: strpos(p, ',') > 0),
      lambda p: string_split(p, ',')[1] || '(' || string_split(p, ',')[2] || ')' || chr(10)), ';' || chr(10)), '') AS industry_identifiers,
  CASE WHEN regexp_matches(regexp_replace(page_count, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_replace(page_count, '^\s+|\s+$', '', 'g') AS INTEGER) END AS page_count,
  coalesce(array_to_string(string_split(links, ','), ';' || chr(10)), '') AS image_links,
  coalesce(array_to_string(string_split(languages, ','), ';' || chr(10)), '') AS language
FROM book_entries
"""

BOOK_ENTRY_IMPORT_SQL = "WITH e AS (" + ENTRY_BOOK_ROWS_SQL.replace(
    "SELECT entry_id,", "SELECT entry_id, submitted_at,") + """)
SELECT (SELECT coalesce(max(id), 0) FROM books) + row_number() OVER (ORDER BY submitted_at, entry_id) AS id,
       title, authors, published_date, industry_identifiers, page_count, image_links, language FROM e
"""

BOOK_CATALOG_SEED_SQL = "SELECT * FROM books"

CATALOG_DEDUPLICATION_SQL = """
SELECT min(id) AS id, title, authors, published_date, industry_identifiers, page_count, image_links, language,
       count(*) AS copies
FROM books GROUP BY ALL
"""


def _pieces(column: str) -> str:
    return rf"list_filter(string_split_regex({column}, ';*\n[;\n]*'), lambda x: x <> '')"


CATALOG_MIGRATION_SQL = rf"""
SELECT id, title, {_pieces("authors")} AS authors, published_date,
       list_transform({_pieces("industry_identifiers")}, lambda x: CASE WHEN regexp_matches(x, '(?s)^.*\(.*\)$')
           THEN {{'type': regexp_extract(x, '(?s)^.*\((.*)\)$', 1), 'identifier': regexp_extract(x, '(?s)^(.*)\(.*\)$', 1)}}
           ELSE {{'type': NULL, 'identifier': x}} END) AS industry_identifiers,
       page_count, {_pieces("image_links")} AS image_links, {_pieces("language")} AS languages
FROM books
"""
