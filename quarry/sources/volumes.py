"""Stored responses of a book-search web service, parsed into one row per volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

VOLUME_INFO = T.StructType([
    T.StructField("title", S), T.StructField("authors", T.ArrayType(S)),
    T.StructField("publisher", S), T.StructField("publishedDate", S),
    T.StructField("description", S),
    T.StructField("industryIdentifiers", T.ArrayType(T.StructType([
        T.StructField("type", S), T.StructField("identifier", S)]))),
    T.StructField("pageCount", T.IntegerType()), T.StructField("categories", T.ArrayType(S)),
    T.StructField("imageLinks", T.MapType(S, S)), T.StructField("language", S),
])

RESPONSE = T.StructType([
    T.StructField("kind", S), T.StructField("totalItems", T.LongType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("kind", S), T.StructField("id", S),
        T.StructField("volumeInfo", VOLUME_INFO)]))),
])


def read_volumes(responses: DataFrame, body: str = "body") -> DataFrame:
    """One typed row per element of ``items`` in each stored response body.

    Bodies are parsed with an explicit schema as the only element of a JSON
    array, so text after the document shows: NULL, truncated or otherwise
    invalid JSON, several documents in one body, and bodies without an
    ``items`` array yield no rows instead of failing the job.  ``pos`` is the 0-based place of
    the volume in its response.
    """
    documents = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), T.ArrayType(RESPONSE), {
        "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = responses.select("*", documents.alias("__docs")).select(
        *responses.columns, F.when(F.size("__docs") == 1, F.get("__docs", F.lit(0))).alias("__doc"))
    items = parsed.select("*", F.posexplode(F.col("__doc.items")).alias("pos", "__item"))
    info = F.col("__item.volumeInfo")
    return items.select(
        *[c for c in responses.columns if c != body],
        F.col("pos").cast("int").alias("pos"),
        F.col("__item.id").alias("volume_id"),
        info["title"].alias("title"),
        info["authors"].alias("authors"),
        info["publisher"].alias("publisher"),
        info["publishedDate"].alias("published_date"),
        info["industryIdentifiers"].alias("industry_identifiers"),
        info["pageCount"].alias("page_count"),
        info["categories"].alias("categories"),
        info["imageLinks"].alias("image_links"),
        info["language"].alias("language"),
    )
