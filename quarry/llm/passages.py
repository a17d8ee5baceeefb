"""Long byte strings that occur more than once, found with sharded suffix arrays."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import pieces
from quarry.llm.near_duplicates import mixed, powers, row_key
from quarry.llm.storage import stored

# Bytes hashed at an anchor, and contexts sorted together in one suffix array.
GRAM, SHARD = 32, 8_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each run of ``length``-byte windows with one anchor: its hash, its place, first window, windows.

    A window's anchor is the start of its 32 bytes with the smallest hash, the
    first one in a tie.  It depends on nothing outside the window, so equal
    windows have equal anchors at the same place.
    """
    hashes = mixed(data.astype(np.uint64) + np.uint64(1))
    span, factor = 1, np.uint64(_BASE)
    with np.errstate(over="ignore"):
        while span < GRAM:
            hashes = hashes[:-span] * factor + hashes[span:]
            factor, span = factor * factor, span * 2
    hashes = mixed(hashes)
    low = np.uint64(0xFFFFFFFF)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    places = (least & low).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    return hashes[places[first]], places[first], first, np.diff(first, append=len(places))


def suffix_order(suffixes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each suffix's place in sorted order within its group, and the bytes it shares with the one before.

    Larsson-Sadakane refinement: a suffix's rank is the number of suffixes in
    smaller classes, and each step splits only the classes that still have
    several members, here by their next eight bytes.  The first suffix of a
    group shares -1 bytes.
    """
    rank = np.searchsorted(group, group)
    blocks = np.ascontiguousarray(suffixes).view(">u8")
    for column in range(blocks.shape[1]):
        active = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
        if not len(active):
            break
        block = blocks[active, column].astype(np.uint64)
        order = np.lexsort((block, rank[active]))
        active, block = active[order], block[order]
        old = np.diff(rank[active], prepend=-1) != 0
        new = old | np.concatenate([[True], block[1:] != block[:-1]])
        at = np.arange(len(active))
        rank[active] += np.maximum.accumulate(at * new) - np.maximum.accumulate(at * old)
    order = np.argsort(rank, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    differs = suffixes[order[1:]] != suffixes[order[:-1]]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), suffixes.shape[1])
    shared[group[order[1:]] != group[order[:-1]]] = -1
    return place, np.concatenate([[-1], shared])


def repeated_windows(bodies: list[bytes], group: np.ndarray, at: np.ndarray, windows: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of each context occur in another context of its group; and one of each kind.

    Contexts are aligned at their anchors, ``at`` bytes into each.  Row i,
    column k is the window that starts k bytes before the anchor.  Two windows
    at one column are equal if their contexts share enough bytes from the
    anchor on and enough before it, which two suffix arrays tell: one of the
    texts from the anchor on, one of the reversed texts before it.
    """
    back = -(-(length - GRAM + 1) // 8) * 8
    ahead = -(-length // 8) * 8
    sizes = np.fromiter(map(len, bodies), np.int64, len(bodies))
    text = np.frombuffer(b"".join([bytes(back), *bodies, bytes(ahead)]), np.uint8)
    anchor = np.cumsum(sizes) - sizes + at + back
    right, shared_right = suffix_order(text[anchor[:, None] + np.arange(ahead)], group)
    left, shared_left = suffix_order(text[anchor[:, None] - 1 - np.arange(back)], group)
    columns = length - GRAM + 1
    repeated = np.zeros((len(bodies), columns), bool)
    kinds = np.zeros((len(bodies), columns), bool)
    for before in range(columns):
        rows = np.flatnonzero((before <= at) & (before > at - windows))
        if not len(rows):
            continue
        kind = (np.cumsum(shared_right < length - before)[right[rows]] * (len(bodies) + 1)
                + np.cumsum(shared_left < before)[left[rows]])
        order = np.argsort(kind, kind="stable")
        same = np.diff(kind[order]) == 0
        repeated[rows[order[1:][same]], before] = True
        repeated[rows[order[:-1][same]], before] = True
        kinds[rows[order[np.concatenate([[True], ~same])]], before] = True
    return repeated, kinds


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first column and end of every run of true values in a table."""
    padded = np.zeros((len(flags), flags.shape[1] + 2), np.int8)
    padded[:, 1:-1] = flags
    change = np.diff(padded, axis=1)
    row, first = np.nonzero(change == 1)
    return row, first, np.nonzero(change == -1)[1]


def repeated_spans(docs: DataFrame, key: Column, text: str = "text", length: int = 400,
                   shard: int = SHARD) -> DataFrame:
    """(key, spans): for every key with any, the byte ranges covered by strings that occur elsewhere.

    A string counts if its ``length`` bytes start anywhere else too, in the
    same text or another one; ranges (first, end) may overlap.

    Texts are cut into contexts, one per anchor.  Equal contexts are counted
    by hash: of several equal ones, all windows are repeated.  One of each
    kind goes, with all others that share its anchor, to a shard, where suffix
    arrays find the windows that contexts have in common.  The contexts of a
    very common anchor are dealt to several shards, which then merge their
    windows by fingerprint.
    """
    rows = docs.select(key.alias("key"), F.col(text).alias("text")).where(F.octet_length("text") >= length)

    def cut(batches):
        for batch in pieces(batches, "text"):
            out: list[list] = [[], [], [], [], [], []]
            for row, body in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                data = body.encode()
                hashes, places, first, windows = anchors(np.frombuffer(data, np.uint8), length)
                context = [xxhash.xxh3_64_intdigest(data[a:a + n + length - 1])
                           for a, n in zip(first.tolist(), windows.tolist(), strict=True)]
                for column, values in zip(out, (hashes.view(np.int64), np.array(context, np.uint64).view(np.int64),
                                                np.full(len(first), row), first, places - first, windows), strict=True):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in out],
                                             ["anchor", "context", "key", "first", "at", "windows"])

    found = rows.mapInArrow(cut, "anchor bigint, context bigint, key bigint, first bigint, at bigint, windows bigint")
    anchor, context = Window.partitionBy("anchor"), Window.partitionBy("anchor", "context")
    counted = (found.withColumn("copies", F.count("*").over(context))
               .withColumn("copy", F.row_number().over(context.orderBy("key", "first")))
               .withColumn("places", F.count("*").over(anchor))
               .withColumn("single", F.count_if(F.col("copies") == 1).over(anchor))
               .withColumn("kinds", F.count_if(F.col("copy") == 1).over(anchor)).where("places > 1"))
    seen = stored(counted.drop("places", "context"), "passage-contexts")

    wanted = seen.where("copy = 1 and single > 0").withColumn("shards", F.ceil(F.col("kinds") / shard))
    wanted = wanted.groupBy("key").agg(F.collect_list(F.struct(
        "anchor", "first", "at", "windows", (F.col("copies") == 1).alias("single"),
        (F.col("shards") > 1).alias("split"), F.pmod(F.xxhash64("key", "first"), "shards").alias("shard"))).alias("cuts"))

    def take(batches):
        for batch in pieces(batches, "text"):
            taken = []
            for row, body, cuts in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "cuts")), strict=True):
                data = body.encode()
                taken += [c | {"key": row, "body": data[c["first"]:c["first"] + c["windows"] + length - 1]} for c in cuts]
            yield pa.RecordBatch.from_pylist(taken, pa.schema([
                ("anchor", pa.int64()), ("shard", pa.int64()), ("split", pa.bool_()), ("single", pa.bool_()),
                ("key", pa.int64()), ("first", pa.int64()), ("at", pa.int64()), ("windows", pa.int64()),
                ("body", pa.binary())]))

    contexts = rows.join(wanted, "key").mapInArrow(
        take, "anchor bigint, shard bigint, split boolean, single boolean, key bigint, first bigint, at bigint, "
              "windows bigint, body binary")

    def compare(table: pa.Table) -> pa.RecordBatch:
        get = {c: table.column(c).to_numpy() for c in ("anchor", "key", "first", "at", "windows", "single", "split")}
        bodies = table.column("body").to_pylist()
        group = np.cumsum(np.diff(get["anchor"], prepend=get["anchor"][:1]) != 0)
        repeated, kinds = repeated_windows(bodies, group, get["at"], get["windows"], length)
        row, near, far = runs(repeated & get["single"][:, None])
        anchor_at = get["first"] + get["at"]
        # Column k starts k bytes before the anchor, so a run's last column is its first byte.
        begin, end = anchor_at[row] - far + 1, anchor_at[row] - near + length
        split, before = np.nonzero(kinds & get["split"][:, None])
        prints = np.zeros(len(split), np.uint64)
        for i in np.unique(split):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
                mixed(np.frombuffer(bodies[i], np.uint8).astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(bodies[i])))])
            mine = split == i
            start = get["at"][i] - before[mine]
            prints[mine] = mixed((sums[start + length] - sums[start]) * powers(_INVERSE, len(bodies[i]))[start])
        start = anchor_at[split] - before
        known = repeated[split, before] | ~get["single"][split]
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([get["key"][row], get["key"][split]])), pa.array(np.concatenate([begin, start])),
            pa.array(np.concatenate([end, start + length])),
            pa.array(np.concatenate([np.zeros(len(row), np.int64), prints.view(np.int64)]),
                     mask=np.arange(len(row) + len(split)) < len(row)),
            pa.array(np.concatenate([np.ones(len(row), bool), known]))],
            ["key", "first", "end", "print", "known"])

    def match(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= shard:
                table = pa.Table.from_batches(held)
                names = table.column("anchor").to_numpy()
                # The last anchor may go on in the next batch.
                whole = int(np.flatnonzero(names != names[-1])[-1]) + 1 if names[0] != names[-1] else 0
                if whole:
                    yield compare(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held and (table := pa.Table.from_batches(held)).num_rows:
            yield compare(table)

    matched = stored(contexts.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard").mapInArrow(
        match, "key bigint, first bigint, end bigint, print bigint, known boolean"), "passage-matches")
    inside = matched.where("print is null").select("key", "first", "end")
    # Windows that only another shard of the same anchor has too.
    prints = matched.where("print is not null")
    across = prints.where("not known").join(
        prints.groupBy("print").count().where("count > 1").select("print"), "print").select("key", "first", "end")
    equal = seen.where("copies > 1").select("key", "first", (F.col("first") + F.col("windows") + length - 1).alias("end"))
    return inside.unionByName(across).unionByName(equal).groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("first", "end"))).alias("spans"))


def joined(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted ranges with overlapping and touching ones as one."""
    out: list[tuple[int, int]] = []
    for span in spans or []:
        if out and span["first"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], span["end"]))
        else:
            out.append((span["first"], span["end"]))
    return out


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    at, kept = 0, []
    for first, end in spans:
        kept.append(data[at:first])
        at = end
    return b"".join([*kept, data[at:]])


def repeat_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every document without its repeated strings.

    NULL and empty texts have no bytes; texts shorter than ``length`` lose
    nothing; repeated rows are copies of each other and lose everything else.
    """
    key = F.xxhash64(doc_id, text)
    spans = repeated_spans(docs, key, text, length)
    rows = docs.select(key.alias("key"), F.col(text).alias("text"), F.col(doc_id).alias("doc_id")).join(
        spans, "key", "left").select("doc_id", "text", "spans")

    def digest(batches):
        for batch in batches:
            out = []
            for row, body, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, cuts = (body or "").encode(), joined(found)
                out.append((row, len(data), sum(b - a for a, b in cuts), len(cuts),
                            hashlib.sha256(without(data, cuts)).hexdigest()))
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(),) * 4 + (pa.string(),), strict=True)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return rows.mapInArrow(digest, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def without_repeats(docs: DataFrame, text: str = "text", length: int = 240) -> DataFrame:
    """``docs`` with every string of ``length`` bytes or more that occurs elsewhere cut out of its texts.

    Whole characters go, and documents of which only white space is left go
    too.  Other rows and columns stay as they are.
    """
    key = row_key(docs)
    spans = repeated_spans(docs, key, text, length)
    rows = docs.select(key.alias("__key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("__row"),
                       F.col(text).alias("__text")).join(spans.withColumnRenamed("key", "__key"), "__key", "left")

    def clean(bodies: pa.Array, found: pa.Array) -> list:
        out = []
        for body, cuts in zip(bodies.to_pylist(), found.to_pylist(), strict=True):
            # A cut may begin or end inside a character; its remaining bytes go with it.
            out.append(without(body.encode(), joined(cuts)).decode(errors="ignore") if cuts else body)
        return out

    def run(batches):
        for batch in batches:
            texts = clean(batch.column("__text"), batch.column("spans"))
            stays = [not cuts or bool(t.strip()) for t, cuts in zip(texts, batch.column("spans").to_pylist(), strict=True)]
            row = batch.column("__row")
            columns = [pa.array(texts, row.type.field(i).type) if row.type.field(i).name == text else row.field(i)
                       for i in range(row.type.num_fields)]
            yield pa.RecordBatch.from_arrays(columns, docs_names).filter(pa.array(stays, pa.bool_()))

    docs_names = docs.columns
    return rows.select("__row", "__text", "spans").mapInArrow(run, docs.schema)
