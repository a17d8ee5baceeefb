"""Column expressions that turn volumes and form entries into stored book rows.

Stored format of the catalog: each author and each ``identifier(type)`` is
followed by a newline and they are joined by ';'; image links are joined by
newlines; missing text is ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import strip_space

STORED_COLUMNS = ["title", "authors", "published_date", "industry_identifiers", "page_count",
                  "image_links", "language"]

NL = "\n"


def _or_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def flatten_volume(title: Column, authors: Column, published_date: Column, identifiers: Column,
                   page_count: Column, image_links: Column, language: Column) -> list[Column]:
    """The seven stored columns of a parsed volume (see ``read_volumes``)."""
    return [
        _or_empty(title).alias("title"),
        _or_empty(F.array_join(F.transform(authors, lambda a: F.concat(a, F.lit(NL))), ";"))
        .alias("authors"),
        _or_empty(published_date).alias("published_date"),
        _or_empty(F.array_join(F.transform(identifiers, lambda i: F.concat(
            i["identifier"], F.lit("("), i["type"], F.lit(")"), F.lit(NL))), ";"))
        .alias("industry_identifiers"),
        F.coalesce(page_count, F.lit(0)).alias("page_count"),
        _or_empty(F.array_join(F.map_values(image_links), NL)).alias("image_links"),
        _or_empty(language).alias("language"),
    ]


def volume_book_rows(volumes: DataFrame, keys: list[str]) -> DataFrame:
    """Stored book rows for parsed volumes, keeping ``keys`` in front."""
    return volumes.select(*keys, *flatten_volume(
        F.col("title"), F.col("authors"), F.col("published_date"), F.col("industry_identifiers"),
        F.col("page_count"), F.col("image_links"), F.col("language")))


def _rejoin(col: Column, sep: str) -> Column:
    # Split on a literal separator and rejoin with ';' + newline, nothing trimmed.
    return _or_empty(F.array_join(F.split(col, sep, -1), ";" + NL))


def _identifiers(col: Column) -> Column:
    parts = F.filter(F.split(col, ";", -1), lambda p: p.contains(","))
    typed = F.transform(parts, lambda p: F.concat(
        F.split(p, ",", -1).getItem(0), F.lit("("), F.split(p, ",", -1).getItem(1), F.lit(")"),
        F.lit(NL)))
    return _or_empty(F.array_join(typed, ";" + NL))


def whole_number(col: Column) -> Column:
    """The trimmed text as a 32-bit integer when it is a whole number in range, else NULL."""
    t = strip_space(col)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def entry_book_rows(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Stored book rows for books typed into the entry form.

    Authors split on ';', links and languages on ','; each list is rejoined by
    ';' plus newline without trimming.  Identifiers typed as ``id,type`` become
    ``id(type)`` plus newline; parts without a comma are dropped.
    """
    return entries.select(
        *keys,
        _or_empty(F.col("title")).alias("title"),
        _rejoin(F.col("authors"), ";").alias("authors"),
        _or_empty(F.col("published_date")).alias("published_date"),
        _identifiers(F.col("industry_identifiers")).alias("industry_identifiers"),
        whole_number(F.col("page_count")).alias("page_count"),
        _rejoin(F.col("links"), ",").alias("image_links"),
        _rejoin(F.col("languages"), ",").alias("language"),
    )


def service_view(books: DataFrame, keep_id: bool = False) -> DataFrame:
    """Catalog rows under the service's output names (publisherDate, pageCount, ...)."""
    cols = [F.col("id")] if keep_id else []
    return books.select(
        *cols, "title", "authors", F.col("published_date").alias("publisherDate"),
        F.col("industry_identifiers").alias("industryIdentifiers"),
        F.col("page_count").alias("pageCount"), F.col("image_links").alias("imageLinks"),
        "language")


def unpacked(text: Column) -> Column:
    """The values of a packed text as a list; a ';' without a line feed next to it belongs to its value."""
    # The look-behind lets a long run of ';' be tried once, not from each of its characters.
    pieces = F.split(F.coalesce(text, F.lit("")), r"(?<!;);*+\n[;\n]*+", -1)
    return F.filter(pieces, lambda x: x != "")


def unpacked_identifiers(text: Column) -> Column:
    """A packed text of 'identifier(type)' values as a list of (type, identifier); others have no type."""
    form = r"(?s)^(.*)\(([^(]*)\)\z"
    return F.transform(unpacked(text), lambda x: F.struct(
        F.when(x.rlike(form), F.regexp_extract(x, form, 2)).alias("type"),
        F.when(x.rlike(form), F.regexp_extract(x, form, 1)).otherwise(x).alias("identifier")))


def typed_books(books: DataFrame) -> DataFrame:
    """The stored catalog with its packed texts as lists; order and repeats stay, empty texts give []."""
    return books.select(
        "id", "title", unpacked(F.col("authors")).alias("authors"), "published_date",
        unpacked_identifiers(F.col("industry_identifiers")).alias("industry_identifiers"), "page_count",
        unpacked(F.col("image_links")).alias("image_links"), unpacked(F.col("language")).alias("languages"))
