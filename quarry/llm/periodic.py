"""Stretches of words that a text repeats over and over, found exactly and collapsed to one turn."""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import pieces

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Positions of ``words`` (small integers) sorted by the words from there on, by doubling ranks."""
    n, width, rank = len(words), 1, words.astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key)
        ordered = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        width *= 2
        if width >= n or rank[order[-1]] == n - 1:
            return order


def common_prefixes(words: list, order: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in ``order`` (0 for the first)."""
    n, shared, out = len(words), 0, [0] * len(words)
    before, place = [-1] * n, [0] * n
    for k in range(n):
        place[order[k]] = k
        before[order[k]] = order[k - 1] if k else -1
    for i in range(n):
        j = before[i]
        if j < 0:
            shared = 0
            continue
        longest = n - max(i, j)
        while shared < longest and words[i + shared] == words[j + shared]:
            shared += 1
        out[place[i]] = shared
        shared = max(0, shared - 1)
    return out


def newly_adjacent(order: list[int], prefixes: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """(i, j, shared): position pairs i < j that become neighbours as classes of suffixes are united.

    Neighbours in suffix order are united by decreasing common prefix, down to
    ``least``.  Each class keeps its positions in order; uniting two classes
    puts the positions of the smaller one between those of the larger.  Both
    suffixes of a new pair share exactly ``shared`` words.
    """
    owner: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def find(i: int) -> int:
        root = i
        while (up := owner.setdefault(root, root)) != root:
            root = up
        while owner[i] != root:
            owner[i], i = root, owner[i]
        return root

    links = [k for k in range(1, len(order)) if prefixes[k] >= least]
    for k in sorted(links, key=prefixes.__getitem__, reverse=True):
        one, two = find(order[k - 1]), find(order[k])
        large, small = members.pop(one, None) or [one], members.pop(two, None) or [two]
        if len(large) < len(small):
            one, two, large, small = two, one, small, large
        last = -1
        for here, following in zip(small, [*small[1:], len(order)]):
            at = bisect(large, here)
            if at and large[at - 1] > last:
                yield large[at - 1], here, prefixes[k]
            if at < len(large) and large[at] < following:
                yield here, large[at], prefixes[k]
            last = here
        if 50 * len(small) < len(large):
            for here in small:
                insort(large, here)
        else:
            large += small
            large.sort()  # merges two ordered stretches
        owner[two] = one
        members[one] = large


def periodic_runs(words: np.ndarray, shortest: int, times: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run, by start and period.

    A run has at least ``shortest`` words and ``times`` periods.  Its start and
    the position one period later share all but one period of it, and no
    position between them shares as much, so they become neighbours when
    classes of that common prefix are united.  Pairs that could be extended to
    the left belong to a run that starts earlier.
    """
    order = suffix_order(words).tolist()
    listed = words.tolist()
    found = []
    for i, j, shared in newly_adjacent(order, common_prefixes(listed, order), shortest - shortest // times):
        period = j - i
        if shared + period >= max(shortest, times * period) and not (i and listed[i - 1] == listed[j - 1]):
            found.append((i, shared + period, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating(words: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Texts in which some ``width`` words in a row occur twice: only these can hold runs."""
    if len(words) < width:
        return owner[:0]
    base = np.uint64(0x9E3779B97F4A7C15)
    hashes = (words.astype(np.uint64) + np.uint64(1)) * base ^ (owner.astype(np.uint64) << np.uint64(40))
    have = 1
    while have < width:
        step = min(have, width - have)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * base + (hashes[step:] ^ (hashes[step:] >> np.uint64(32)))
        have += step
    order = np.argsort(hashes)
    same = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
    return np.unique(owner[same])


def collapse_repeats(docs: DataFrame, text: str = "text", keep: list[str | Column] | None = None,
                     shortest: int = 24, times: int = 3) -> DataFrame:
    """``keep`` columns of every row plus ``n_words``, ``runs`` and ``collapsed``.

    Words are separated by ASCII white space and compared exactly.  A run is a
    stretch of at least ``shortest`` words that repeats with its smallest period
    ``times`` times or more and that no neighbouring word extends; ``runs``
    lists start (word number from 0), length and period of all of them by
    start, then period.  ``collapsed`` joins by single spaces the words that no
    run holds beyond its first period.  NULL, empty and blank texts have no
    words; rows are handled each on their own and other columns are ignored.
    """
    kept = docs.select(*(keep or []), F.col(text).alias("__text"))
    schema = kept.drop("__text").schema
    out_type = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    for field in docs.sparkSession.createDataFrame([], out_type).schema:
        schema = schema.add(field)

    def run(batches):
        for batch in pieces(batches, "__text"):
            texts = [(t.as_py() or "").encode().split() for t in batch.column("__text")]
            number = {w: i for i, w in enumerate(dict.fromkeys(w for words in texts for w in words))}
            sizes = np.array([len(words) for words in texts])
            ids = np.fromiter((number[w] for words in texts for w in words), np.int64, sizes.sum())
            starts = np.cumsum(sizes) - sizes
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for i in repeating(ids, np.repeat(np.arange(len(texts)), sizes), shortest - shortest // times).tolist():
                own = np.unique(ids[starts[i]:starts[i] + sizes[i]], return_inverse=True)[1]
                found[i] = periodic_runs(own, shortest, times)
                dropped = np.zeros(sizes[i] + 1, np.int64)
                for start, length, period in found[i]:
                    dropped[start + period] += 1
                    dropped[start + length] -= 1
                texts[i] = [w for w, d in zip(texts[i], np.cumsum(dropped).tolist()) if not d]
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            runs = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in found]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(RUN)),
                 pa.array([b" ".join(words).decode() for words in texts], pa.string())], schema.names)

    return kept.mapInArrow(run, schema)


def strongest(runs: str) -> Column:
    """The run of ``runs`` with the most periods; on ties the first by start, then period. NULL without runs."""
    better = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    return F.aggregate(F.slice(F.col(runs), 2, F.greatest(F.size(runs), F.lit(1))), F.get(F.col(runs), F.lit(0)),
                       lambda best, run: F.when(better(best, run), run).otherwise(best))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Digest of every document's runs.

    doc_id, n_runs, the start, length, period and exponent_milli (periods in
    thousandths) of its strongest run, and SHA-256 of all runs and of the
    collapsed text.
    """
    found = collapse_repeats(docs, keep=["doc_id"]).withColumn("best", strongest("runs"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
