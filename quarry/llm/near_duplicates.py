"""Documents with nearly the same word shingles, found exactly with PartEnum signatures."""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import flat_bytes, pieces
from quarry.llm.storage import stored
from quarry.operators.graphs import connected_components

_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint64)
_SPACE = np.array([c in (9, 10, 11, 12, 13, 32) for c in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# 64-bit words of the parity sketches that rule out pairs: a small one for all, a fine one for the rest.
SKETCH, FINE = 8, 64
# Sets of a signature that all its others are compared with before pairs are formed.
HUBS = 3
# Sets of one signature that a task compares with each other.
BLOCK = 2000


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64."""
    return _powers(base, 1 << max(16, n.bit_length()))[:n]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (A-Z lower-cased) and the number of the text it is in."""
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] |= word[inner]
    last[inner - 1] |= word[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    # Prefix sums of a polynomial give each word's own sum; the inverse power moves it to the origin.
    sums = np.cumsum(mixed(_LOWER[data] + np.uint64(1)) * powers(_BASE, len(data)))
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mixed((sums[ends] - before) * powers(_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Per text the sorted hashes of its distinct ``n``-word shingles; fewer words count as one shingle."""
    data, offsets = flat_bytes(texts)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(texts)
    hashes, owner = word_hashes(data, offsets)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    rolled = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        rolled = mixed(rolled + hashes[i:len(hashes) - n + 1 + i] * np.uint64(2 * i + 1))
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= n:
            out.append(np.unique(rolled[a:b - n + 1]))
        elif b > a:
            whole = np.sum(hashes[a:b] * powers(_BASE, int(b - a))) + np.uint64(b - a)
            out.append(mixed(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


class Signatures:
    """PartEnum signatures for a Jaccard similarity of at least ``percent`` / 100.

    Set sizes fall in bands; two similar sets share a band that both sign for.
    In a band with sizes up to u, similar sets differ in at most k elements,
    k = 2u (1 - s) / (1 + s).  The shingle domain is hashed into ``groups`` of
    ``parts`` partitions.  Some groups then hold at most ``slack`` of the
    differences, and there the sets agree on a subset of parts - slack
    partitions.  A signature is the content of such a subset.

    With ``spare`` more groups than needed, each set may leave out its
    ``spare`` lightest signatures (by element count, then value) and similar
    sets still share one: this drops near-empty, frequent signatures.
    """

    def __init__(self, percent: int, parts: int = 3, slack: int = 1):
        self.percent, self.parts, self.slack = percent, parts, slack
        self.width = 2 * math.log(100 / percent)
        self.subsets = [list(c) for c in combinations(range(parts), parts - slack)]

    def bands(self, size: int) -> list[int]:
        """The size's own band, and the next one if similar larger sets may lie there."""
        own = int(math.log(size) / self.width + 1e-9)
        above = int(math.log(size * 100 / self.percent) / self.width + 1e-9)
        return [own] if above == own else [own, above]

    def of(self, elements: np.ndarray) -> np.ndarray:
        out = [np.zeros(0, np.uint64)]
        for band in self.bands(len(elements)):
            largest = math.exp((band + 1) * self.width)
            k = int(2 * largest * (100 - self.percent) / (100 + self.percent) + 1e-6)
            if not k:
                continue  # only equal sets are similar
            needed = k // (self.slack + 1) + 1
            spare = -(-needed // 6)
            groups = needed + spare
            cells = groups * self.parts
            salted = mixed(elements + np.uint64(band + 1) * np.uint64(_BASE))
            cell = (salted % np.uint64(cells)).astype(np.int64)
            order = np.argsort(cell, kind="stable")
            counts = np.bincount(cell, minlength=cells)
            running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(salted[order]))])
            ends = np.cumsum(counts)
            sums = (running[ends] - running[ends - counts]).reshape(groups, self.parts)
            counts = counts.reshape(groups, self.parts)
            place = np.arange(groups, dtype=np.uint64) + np.uint64(groups * band)
            values, weights = [], []
            for i, subset in enumerate(self.subsets):
                value = place * np.uint64(len(self.subsets)) + np.uint64(i)
                for part in subset:
                    value = mixed(value + sums[:, part])
                values.append(value)
                weights.append(counts[:, subset].sum(axis=1))
            value, weight = np.concatenate(values), np.concatenate(weights)
            out.append(value[np.lexsort((value, weight))[spare:]])
        return np.concatenate(out)


def sketch(elements: np.ndarray, words: int = SKETCH) -> np.ndarray:
    """Parities of the elements' hash buckets: sets that differ in d elements differ in d bits at most."""
    odd = np.bincount((elements >> np.uint64(20)) % np.uint64(64 * words), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def identity(elements: np.ndarray) -> int | None:
    """One signed 64-bit number for a set, None for the empty one."""
    if not len(elements):
        return None
    return int((np.sum(mixed(elements)) + np.uint64(len(elements))).view(np.int64))


def fine_sketches(described: DataFrame) -> DataFrame:
    """(set, n, fine) of every set with words."""
    return described.where("n_shingles > 0").groupBy("set").agg(F.first("n_shingles").alias("n"), F.first("fine").alias("fine"))


def sketched_pairs(part: np.ndarray, block: np.ndarray, n: np.ndarray, fine: np.ndarray, apart: bool,
                   percent: int) -> np.ndarray:
    """Index pairs of one signature's sets in different components whose sizes and sketches allow the similarity."""
    found = [np.zeros((2, 0), np.int64)]
    step = max(1, (1 << 15) // len(n))
    for i in range(0, len(n), step):
        a = slice(i, i + step)
        good = (part[a, None] < part) & (100 * np.minimum(n[a, None], n) >= percent * np.maximum(n[a, None], n))
        if apart:
            good &= block[a, None] != block
        x, y = np.nonzero(good)
        bits = np.bitwise_count(fine[x + i] ^ fine[y]).sum(axis=1, dtype=np.int64)
        near = bits * (100 + percent) <= (100 - percent) * (n[x + i] + n[y])
        found.append(np.stack([x[near] + i, y[near]]))
    return np.concatenate(found, axis=1)


def different_parts(left: DataFrame, sketches: DataFrame, percent: int, block: int = BLOCK) -> DataFrame:
    """(a, b): sets of different ``part`` that share a signature and may be similar.

    The sets of a signature are compared as a matrix of sketches inside a task,
    so only possible links leave it.  Those of a large signature are dealt into
    blocks, and every two blocks meet in a group of their own.
    """
    dealt = (left.withColumn("blocks", F.ceil(F.col("sets") / block).cast("int"))
             .withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("signature", F.least("block", "other"), F.greatest("block", "other")).alias("group"),
                     (F.col("block") != F.col("other")).alias("apart"), "block", "set", "part"))

    def pairs(table: pa.Table) -> pa.RecordBatch:
        group, apart, block, name, part, n = (table.column(c).to_numpy() for c in ("group", "apart", "block", "set", "part", "n"))
        fine = table.column("fine").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(n), FINE)
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        found = [np.zeros((2, 0), np.int64)]
        for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(n)]):
            if j > i + 1:
                found.append(i + sketched_pairs(part[i:j], block[i:j], n[i:j], fine[i:j], apart[i], percent))
        one, two = name[np.concatenate(found, axis=1)]
        both = np.unique(np.stack([np.minimum(one, two), np.maximum(one, two)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["a", "b"])

    def compare(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            group = table.column("group").to_numpy()
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if whole:
                yield pairs(table.slice(0, whole))
            rest = table.slice(whole)
        if rest is not None and rest.num_rows:
            yield pairs(rest)

    return (dealt.join(sketches, "set").repartition("group").sortWithinPartitions("group")
            .mapInArrow(compare, "a bigint, b bigint"))


def similar(docs: DataFrame, key: Column, order: Column, text: str = "text", n: int = 5,
            percent: int = 80, parts: int = 3) -> DataFrame:
    """(key, order, n_shingles, component) of every row.

    Two documents link when their sets of ``n``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component`` is the smallest
    ``order`` (a long) reachable over links, the document's own included.
    NULL and empty texts have no shingles and link with nothing; repeated rows
    are equal documents.  ``key`` (a long) must tell different rows apart.

    Equal sets are one node.  Nodes that share a signature are candidates.
    First each is compared with a few hubs of each of its signatures, then only
    nodes of different components with each other, as far as a parity sketch
    allows a link.  So a large group of copies is compared with a few of its
    members, not pair by pair, and no link between components is missed.
    """
    rows = docs.select(key.alias("key"), order.cast("long").alias("order"), F.col(text).alias("text"))
    signatures = Signatures(percent, parts)

    def describe(batches):
        for batch in pieces(batches, "text"):
            sets = shingle_sets(batch.column("text"), n)
            yield pa.RecordBatch.from_arrays([
                batch.column("key"), batch.column("order"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([identity(s) for s in sets], pa.int64()),
                *(pa.array([sketch(s, words) for s in sets], pa.list_(pa.int64())) for words in (SKETCH, FINE))],
                ["key", "order", "n_shingles", "set", "sketch", "fine"])

    def sign(batches):
        signed: set[int] = set()  # equal sets of one partition sign once
        for batch in pieces(batches, "text"):
            found = []
            for elements in shingle_sets(batch.column("text"), n):
                name = identity(elements)
                if name is not None and name not in signed:
                    signed.add(name)
                    values = signatures.of(elements).view(np.int64)
                    found.append((np.full(len(values), name), values))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                 ["set", "signature"])

    def elements(batches):
        for batch in pieces(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), n)]
            yield pa.RecordBatch.from_arrays([batch.column("set"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["set", "elements"])

    described = stored(rows.mapInArrow(describe, "key bigint, order bigint, n_shingles bigint, set bigint, "
                                                 "sketch array<bigint>, fine array<bigint>"), "shingle-sets")

    # Signatures of two or more different sets, each with its first sets in hash order as hubs.
    bucket = Window.partitionBy("signature")
    ranked = bucket.orderBy(F.xxhash64("set"), "set").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    shared = stored(rows.select("text").mapInArrow(sign, "set bigint, signature bigint").repartition("signature")
                    .dropDuplicates(["signature", "set"]).withColumn("sets", F.count("*").over(bucket))
                    .withColumn("hubs", F.array(*(F.nth_value("set", i + 1).over(ranked) for i in range(HUBS))))
                    .where("sets > 1"), "shared-signatures")
    about = described.where("n_shingles > 0").groupBy("set").agg(
        F.struct(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")).alias("about"),
        F.min("key").alias("key"))
    about = stored(shared.select("set").distinct().join(about, "set"), "candidate-sets")

    def possible(a: str, b: str) -> Column:
        """Whether sizes and sketches allow the similarity: sets differ in as many elements as sketches in bits."""
        size, other = F.col(f"{a}.n"), F.col(f"{b}.n")
        bits = F.aggregate(F.zip_with(f"{a}.sketch", f"{b}.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                           F.lit(0), lambda x, y: x + y) if a.startswith("fine") else sum((F.bit_count(
                               F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH)), F.lit(0))
        return ((100 * F.least(size, other) >= percent * F.greatest(size, other))
                & (bits * (100 + percent) <= (100 - percent) * (size + other)))

    def both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        """``pairs`` with ``column`` of each side's set as ``column``_a and ``column``_b."""
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("set").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs

    def keys_of(pairs: DataFrame) -> DataFrame:
        # Stored first, so that Spark knows how small it is before it reads the other side.
        return stored(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(about, "set")
                      .select("set", "key"), "compared-keys")

    def linked(pairs: DataFrame) -> DataFrame:
        """The (a, b) pairs that are similar indeed: only their texts are read again, for the sets themselves."""
        pairs = stored(pairs, "sketched-pairs")
        fine = described.select("key", F.struct(F.col("n_shingles").alias("n"), F.col("fine").alias("sketch")).alias("fine"))
        fine = keys_of(pairs).join(fine, "key").dropDuplicates(["set"])
        pairs = stored(both(pairs, fine, "fine").where(possible("fine_a", "fine_b")).select("a", "b"), "possible-links")
        sets = stored(keys_of(pairs).join(rows.select("key", "text"), "key").select("set", "text")
                      .mapInArrow(elements, "set bigint, elements array<bigint>"), "compared-sets")
        common = F.size(F.array_intersect("elements_a", "elements_b"))
        union = F.size("elements_a") + F.size("elements_b") - common
        return stored(both(pairs, sets, "elements").where(100 * common >= percent * union).select("a", "b").distinct(),
                      "links")

    def components(edges: DataFrame) -> DataFrame:
        return connected_components(edges.select(F.lit(0).alias("g"), "a", "b")).select(
            F.col("node").alias("set"), F.col("component").alias("part"))

    # Every set against the hubs of its signatures.
    stars = shared.select(F.col("set").alias("a"), F.explode("hubs").alias("b")).where("a != b").distinct()
    links = linked(both(stars, about, "about").where(possible("about_a", "about_b"))
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    # What is left: pairs without a hub, from different components, that share a signature.
    placed = about.select("set").join(components(links), "set", "left").withColumn("part", F.coalesce("part", "set"))
    left = (shared.where(F.col("sets") > HUBS + 1).where(~F.array_contains("hubs", F.col("set")))
            .select("signature", "sets", "set").join(placed, "set"))
    across = different_parts(left, fine_sketches(described), percent).distinct()
    final = components(links.unionByName(linked(across)))

    named = described.select("key", "order", "n_shingles", "set").join(final, "set", "left").withColumn(
        "part", F.coalesce("part", "set"))
    lowest = named.where("part is not null").groupBy("part").agg(F.min("order").alias("component"))
    return named.join(lowest, "part", "left").select(
        "key", "order", "n_shingles", F.coalesce("component", "order").alias("component"))


def row_key(docs: DataFrame) -> Column:
    """A 64-bit hash of all columns.  Maps, which Spark does not hash, count as JSON."""
    return F.xxhash64(*(
        F.to_json(F.struct(F.col(f"`{f.name}`")), {"ignoreNullFields": "false"}) if "map<" in f.dataType.simpleString()
        else F.col(f"`{f.name}`") for f in docs.schema))


def without_near_duplicates(docs: DataFrame, text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; documents without words all stay once.

    Repeated equal rows count as copies.  Columns stay as they are.
    """
    key = row_key(docs)
    groups = similar(docs, key, key, text, n, percent)
    first = groups.where("key = component").select(F.col("key").alias("__key")).distinct()
    kept = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("__row"), key.alias("__key"))
    return kept.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select("__row.*")
