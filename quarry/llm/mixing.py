"""Mixing sources to target weights by thresholds on a document hash."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

# Hash bits resolved by one histogram, and histograms in a row (48 bits in all).
BITS, LEVELS = 12, 4


def capped_shares(sources: DataFrame, cap: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size, weight).

    The targets share the total size by weight.  None exceeds ``cap`` times
    its source's size; what it gives up is shared again among the others by
    weight.  In order of size per weight the sources that hit the cap come
    first, so running sums find the final share per unit of weight.
    ``sources`` has one row per source of the mix.
    """
    ratio = F.col("source_size") * cap / F.col("weight")
    order = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    placed = sources.withColumns({"__full": ratio, "__level": left / weights, "__place": F.row_number().over(order)})
    # The first source below the cap fixes the share per unit of weight.
    share = F.min(F.when(F.col("__level") <= F.col("__full"), F.struct("__place", "__level"))).over(everything)
    target = F.least(F.col("weight") * share["__level"], F.col("source_size") * cap)
    return placed.select("source", "source_size", target.cast("double").alias("target"))


def document_size(text: str) -> Column:
    """Words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def thresholds(sized: DataFrame, weights: DataFrame | None = None, cap: int = 3, cycle: int = 3) -> DataFrame:
    """(name, source_size, target, whole, threshold) per source, from (source, size, hash) per document.

    Documents of a source are taken ``whole`` times, and once more if their
    hash is below the threshold.  The threshold comes from sums per source and
    hash bucket: the bucket where the rest of the target runs out is split
    again until 48 bits are fixed, so no source is sorted or gathered.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        sources = sources.withColumn("weight", (order - 1) % cycle + 1)
    else:
        named = weights.select(F.col("source").alias("name"), "weight").where("weight > 0")
        sources = sources.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    targets = stored(capped_shares(sources, cap).withColumnRenamed("source", "name"), "mix-targets")

    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    limits = targets.select("name", (F.col("target") - whole * F.col("source_size")).alias("rest"),
                            F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        # Sums by the next 12 hash bits, within the bucket that the last level left open.
        bucket = F.shiftrightunsigned("hash", 64 - BITS * level)
        inside = sized.join(limits, F.col("source").eqNullSafe(F.col("name"))).where(
            F.shiftright(bucket, BITS) == F.col("prefix"))
        sums = inside.groupBy("name", "rest", bucket.alias("bucket")).agg(F.sum("size").alias("n"))
        run = sums.withColumn("before", F.sum("n").over(Window.partitionBy("name").orderBy("bucket")) - F.col("n"))
        limits = stored(run.where("before <= rest").groupBy("name").agg(F.max_by(F.struct(
            F.col("bucket").alias("prefix"), (F.col("rest") - F.col("before")).alias("rest"), "n"), "bucket").alias("open"))
            .select("name", "open.*"), f"mix-level-{level}")
    # The last open bucket holds one document as a rule: it goes in if that comes nearer to the target.
    last = limits.select(F.col("name").alias("__name"), (
        F.col("prefix") + F.when(F.col("rest") * 2 >= F.col("n"), 1).otherwise(0)).alias("threshold"))
    return targets.join(last, F.col("name").eqNullSafe(F.col("__name"))).select(
        "name", "source_size", "target", whole.alias("whole"), "threshold")


def copies(hashes: Column, cap: int = 3) -> Column:
    """How often a document with this hash is taken, beside its source's thresholds."""
    extra = F.when(F.shiftrightunsigned(hashes, 64 - BITS * LEVELS) < F.col("threshold"), 1).otherwise(0)
    return F.coalesce(F.least(F.col("whole") + extra, F.lit(cap)), F.lit(0)).cast("long")


def measured(docs: DataFrame, keys: list[str], source: str, text: str) -> DataFrame:
    """(keys, source, size, hash) of every document, stored once for all passes over the hashes."""
    return stored(docs.select(F.struct(*keys).alias("keys"), F.col(source).alias("source"),
                              document_size(text).alias("size"), F.xxhash64(*keys, text).alias("hash")), "mix-sizes")


def mix(docs: DataFrame, weights: DataFrame | None = None, source: str = "source", text: str = "text",
        keys: tuple[str, ...] = ("doc_id",), cap: int = 3, cycle: int = 3) -> DataFrame:
    """How often the mix takes every document: ``keys``, source, size, source_size, target, copies.

    ``weights`` holds one (source, weight) row per source; sources without a
    row weigh 0 and are left out.  Without it the sources weigh 1, 2, ...
    ``cycle``, 1, ... in the order of their names, NULL last.  Targets share
    the words of all documents by weight, at most ``cap`` times a source's own.

    The hash covers keys and text: reruns agree, and repeated equal rows go in
    or out together.  A NULL text has size 0, a NULL source is a source, an
    empty table gives no rows.
    """
    sized = measured(docs, list(keys), source, text)
    marks = thresholds(sized, weights, cap, cycle)
    return sized.join(marks, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "keys.*", "source", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), copies(F.col("hash"), cap).alias("copies"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, source: str = "source", text: str = "text",
                    key: str = "doc_id", cap: int = 3, cycle: int = 3) -> DataFrame:
    """The documents that the mix takes, with how often in a last column ``copies``; see ``mix``."""
    marks = thresholds(measured(docs, [key], source, text), weights, cap, cycle)
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "copies")).alias("__row"),
                      F.col(source).alias("__source"), F.xxhash64(key, text).alias("__hash"))
    return (row.join(marks, F.col("__source").eqNullSafe(F.col("name")))
            .select("__row.*", copies(F.col("__hash"), cap).alias("copies")).where("copies > 0"))
