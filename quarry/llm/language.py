"""Languages of web pages, fused from their text, markup, address and host."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.batches import flat_bytes, pieces
from quarry.llm.storage import stored
from quarry.llm.urls import host_of

# Hash slots for groups of three bytes.
SLOTS = 1 << 15
# Tasks that add up the counts of one language.
PARTS = 8
# Every byte lies in three groups, so a group counts as a third of an independent one.
WEIGHT = 1 / 3
# Raw content and comments, which end with the page if nothing else ends them, and tags.
HIDDEN = re.compile(r"<(script|style|noscript)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>", re.S | re.I)


def slots(data: np.ndarray) -> np.ndarray:
    """The hash slot of every group of three bytes (letters lower-cased, the rest as spaces)."""
    upper = (data >= 65) & (data <= 90)
    kept = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    low = np.where(kept, data + 32 * upper, 32).astype(np.uint32)
    code = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(17)


@dataclass
class LanguageModel:
    """Log-likelihoods of byte groups by language, one row per language."""

    languages: list[str]
    logs: np.ndarray

    def evidence(self, text: str) -> np.ndarray:
        """Log-likelihood of the whole text by language."""
        data = np.frombuffer(text.encode(), np.uint8)
        if len(data) < 3:
            return np.zeros(len(self.languages))
        return self.logs @ np.bincount(slots(data), minlength=SLOTS) * WEIGHT


def group_counts(texts: pa.Array) -> np.ndarray:
    """How often each hash slot occurs in the texts; no group spans two of them."""
    data, offsets = flat_bytes(texts)
    if len(data) < 3:
        return np.zeros(SLOTS, np.int64)
    found = slots(data)
    spanning = np.concatenate([offsets[1:-1] - 2, offsets[1:-1] - 1])
    return np.bincount(np.delete(found, spanning[(spanning >= 0) & (spanning < len(found))]), minlength=SLOTS)


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count byte groups by language on all labelled texts; NULLs and languages without any group are ignored.

    Tasks pass on counts, never texts, so every language is learnt however
    rare it is and wherever its texts are stored, and reruns agree.
    """
    rows = labelled.select(F.col(language).alias("lang"), F.col(text).alias("text")).dropna()
    schema = pa.schema([("lang", pa.string()), ("part", pa.int32()), ("counts", pa.list_(pa.int64()))])
    columns = "lang string, part int, counts array<bigint>"

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in pieces(batches, "text"):
            names = batch.column("lang")
            for name in names.unique().to_pylist():
                totals[name] = totals.get(name, 0) + group_counts(batch.column("text").filter(pc.equal(names, name)))
        for name, counts in totals.items():
            if counts.any():
                yield pa.RecordBatch.from_pydict({"lang": [name] * PARTS, "part": list(range(PARTS)),
                                                  "counts": list(counts.reshape(PARTS, -1))}, schema)

    def add(batches):
        totals: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            values = batch.column("counts").flatten().to_numpy().reshape(batch.num_rows, -1)
            for key, counts in zip(zip(batch.column("lang").to_pylist(), batch.column("part").to_pylist()), values):
                totals[key] = totals.get(key, 0) + counts
        yield pa.RecordBatch.from_pydict({"lang": [k[0] for k in totals], "part": [k[1] for k in totals],
                                          "counts": list(totals.values())}, schema)

    sums = rows.mapInArrow(count, columns).repartition("lang", "part").mapInArrow(add, columns).collect()
    names = sorted({r.lang for r in sums})
    smooth = np.full((len(names), PARTS, SLOTS // PARTS), 0.5)
    for lang, part, counts in sums:
        smooth[names.index(lang), part] += counts
    smooth = smooth.reshape(len(names), SLOTS)
    return LanguageModel(names, np.log(smooth / smooth.sum(axis=1, keepdims=True)))


def matching(languages: list[str], hint: Column, reliability: float) -> Column:
    """Log-likelihoods of a declared language; 0 for all where it is missing or unknown."""
    right, wrong = float(np.log(reliability)), float(np.log((1 - reliability) / max(1, len(languages) - 1)))
    known = hint.isin(*languages)
    return F.array(*(F.when(known, F.when(hint == n, right).otherwise(wrong)).otherwise(0.0) for n in languages))


def added(*terms: Column) -> Column:
    first, *rest = terms
    for term in rest:
        first = F.zip_with(first, term, lambda a, b: a + b)
    return first


def normalised(logs: Column) -> Column:
    """Probabilities from log-likelihoods."""
    powers = F.transform(F.array(logs), lambda x: F.transform(x, lambda v: F.exp(v - F.array_max(x))))[0]
    return F.transform(F.array(powers), lambda p: F.transform(
        p, lambda v: v / F.aggregate(p, F.lit(0.0), lambda a, b: a + b)))[0]


def identify(pages: DataFrame, model: LanguageModel, key: str = "page_id", url: str = "url", html: str = "html",
             strength: float = 5.0) -> DataFrame:
    """key, host, declared, suffix_lang, lang and probability of every page.

    Adds up the log-likelihoods of the page's text, its declared language
    (``<html lang>``) and a language code in its address (last part of the
    host), and the log prior of its host.  Priors are the mean probabilities
    over the host's pages, smoothed by those of its domain, which are smoothed
    by those of all pages, each with the weight of ``strength`` pages.  Pages
    without text, markup or address rest on the other evidence; an empty
    table gives no rows.  Ties go to the first language by name.  A model that
    learnt no language, from an empty table, leaves lang and probability NULL.
    """
    n, languages = len(model.languages), model.languages
    source = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), F.lower(F.regexp_extract(
        F.coalesce(html, F.lit("")), r"(?i)<html[^<>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1)).alias("declared"),
        F.coalesce(html, F.lit("")).alias("html"))
    if not n:
        return source.select(F.col("key").alias(key), "host", F.nullif("declared", F.lit("")).alias("declared"), *(
            F.lit(None).cast(t).alias(c) for c, t in (("suffix_lang", "string"), ("lang", "string"), ("probability", "double"))))
    schema = source.drop("html").schema.add("logs", T.ArrayType(T.DoubleType()))

    def read(batches):
        for batch in batches:
            logs = [model.evidence(HIDDEN.sub(" ", h)).tolist() for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(3)), pa.array(logs, pa.list_(pa.float64()))], schema.names)

    suffix = F.substring_index("host", ".", -1)
    own = stored(source.mapInArrow(read, schema).withColumn("suffix_lang", F.when(suffix.isin(*languages), suffix))
                 .withColumn("logs", added(F.col("logs"), matching(languages, F.col("declared"), 0.9),
                                           matching(languages, F.col("suffix_lang"), 0.7)))
                 .withColumn("domain", F.substring_index("host", ".", -2))
                 .withColumn("p", normalised(F.col("logs"))), "language-evidence")

    sums = [F.sum(F.col("p")[i]).alias(f"s{i}") for i in range(n)]
    hosts = own.groupBy("domain", "host").agg(F.count("*").alias("pages"), *sums)
    again = [F.sum(f"s{i}").alias(f"d{i}") for i in range(n)]
    domains = hosts.groupBy("domain").agg(F.sum("pages").alias("domain_pages"), *again)
    total = domains.agg(F.sum("domain_pages"), *(F.sum(f"d{i}") for i in range(n))).first()
    overall = [(x + 1.0) / (total[0] + n) for x in total[1:]] if total[0] else [1.0 / n] * n
    domain_prior = [(F.col(f"d{i}") + strength * overall[i]) / (F.col("domain_pages") + strength) for i in range(n)]
    priors = hosts.join(domains, "domain").select(F.col("host").alias("__host"), F.array(*(
        F.log((F.col(f"s{i}") + strength * domain_prior[i]) / (F.col("pages") + strength)) for i in range(n))
    ).alias("prior"))
    fused = own.join(priors, F.col("host") == F.col("__host")).withColumn(
        "posterior", normalised(added(F.col("logs"), F.col("prior"))))
    best = F.array_max("posterior")
    names = F.array(*map(F.lit, languages))
    return fused.select(F.col("key").alias(key), "host", F.nullif("declared", F.lit("")).alias("declared"),
                        "suffix_lang", F.get(names, (F.array_position("posterior", best) - 1).cast("int")).alias("lang"),
                        best.alias("probability"))
