"""Explicit schemas of the stored tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps column types
stable across loads and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TICKETS = _schema(
    ("summons_number", L), ("plate_id", S), ("registration_state", S), ("plate_type", S),
    ("issue_date", S), ("violation_code", I), ("vehicle_body_type", S), ("vehicle_make", S),
    ("issuing_agency", S), ("street_name", S), ("violation_time", S), ("vehicle_year", I),
    ("loaded_at", TS),
)

CITIES = _schema(
    ("city_id", L), ("city", S), ("state_id", S), ("state_name", S), ("county_name", S),
    ("population", S), ("lat", D), ("lng", D), ("zips", S),
)

FEATURES = [f"n{i}" for i in range(45)]
CATEGORIES = [f"c{i}" for i in range(5)]
CLICKLOG = _schema(
    ("row_id", L), ("listing_id", L), ("doc_rank", I), ("clicked", I), ("doc_id", L),
    *[(f, D) for f in FEATURES], *[(c, I) for c in CATEGORIES],
)

LETOR_LINES = _schema(("line_id", L), ("value", S))

VOLUMES = _schema(
    ("response_id", L), ("fetched_at", TS), ("search_terms", S), ("http_status", I), ("body", S),
)

BOOK_ENTRIES = _schema(
    ("entry_id", L), ("submitted_at", TS), ("title", S), ("authors", S), ("published_date", S),
    ("industry_identifiers", S), ("page_count", S), ("links", S), ("languages", S),
)

BOOKS = _schema(
    ("id", L), ("title", S), ("authors", S), ("published_date", S), ("industry_identifiers", S),
    ("page_count", I), ("image_links", S), ("language", S),
)

IMAGES = _schema(("path", S), ("modified_at", TS), ("length", L), ("content", T.BinaryType()))

ACCUSATIONS = _schema(("case_id", L), ("accuser", L), ("accused", L))

MAZES = _schema(("maze_id", L), ("n_rows", I), ("n_cols", I), ("layout", S))

POINTS = _schema(("group_id", L), ("name", S), ("x", L), ("y", L))

SEQUENCES = _schema(("seq_id", L), ("line", S))

TICKET_DROP = _schema(("line_id", L), ("file_id", L), ("loaded_at", TS), ("value", S))

SCHEMAS = {
    "tickets": TICKETS, "cities": CITIES, "clicklog": CLICKLOG, "letor_lines": LETOR_LINES,
    "volumes": VOLUMES, "book_entries": BOOK_ENTRIES, "books": BOOKS, "images": IMAGES,
    "accusations": ACCUSATIONS, "mazes": MAZES, "points": POINTS, "sequences": SEQUENCES,
    "ticket_drop": TICKET_DROP, "clicklog_heldout": CLICKLOG,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False) -> DataFrame:
    """Read a CSV file with a header line.

    With a schema the columns get those types; otherwise every column is text
    unless ``infer`` asks Spark to sample the file for types.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer).csv(path)
