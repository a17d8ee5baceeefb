"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import SCHEMA, documents

from quarry.llm import near_duplicates, passages


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def groups(rows, n, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    best = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= percent * len(x | y) and best[a] != best[b]:
                    best[a] = best[b] = min(v for v in (best[a], best[b]) if v is not None)
                    changed = True
    return sorted(((i, len(s), c) for (i, _), s, c in zip(rows, sets, best, strict=True)), key=repr)


@pytest.mark.parametrize(("n", "percent", "parts"), [(3, 90, 2), (5, 80, 3), (2, 70, 3)])
def test_groups_equal_brute_force(spark, n, percent, parts):
    docs = spark.createDataFrame(documents(), SCHEMA)
    found = near_duplicates.similar(docs, F.xxhash64("doc_id", "text"), F.col("doc_id"), n=n, percent=percent, parts=parts)
    rows = [(r[0], r[1]) for r in documents()]
    assert sorted(((r.order, r.n_shingles, r.component) for r in found.collect()), key=repr) == groups(rows, n, percent)


@pytest.mark.parametrize("block", [2000, 3])
def test_sets_of_one_signature_meet_across_components_only(spark, block):
    rng = random.Random(1)
    made = []
    for _ in range(60):
        made.append({*range(100)} - {rng.randrange(100) for _ in range(rng.randrange(20))} | {rng.randrange(100, 130) for _ in range(5)})
    sets = [near_duplicates.mixed(np.array(sorted(s), "uint64")) for s in made]
    rows = [(g, 60, i, i % 7) for g in (1, 2) for i in range(60) if (g + i) % 3]
    left = spark.createDataFrame(rows, "signature bigint, sets bigint, set bigint, part bigint")
    fine = [(i, len(s), near_duplicates.sketch(s, near_duplicates.FINE).tolist()) for i, s in enumerate(sets)]
    found = near_duplicates.different_parts(left, spark.createDataFrame(fine, "set bigint, n bigint, fine array<bigint>"), 80, block)
    found = [tuple(r) for r in found.distinct().collect()]
    similar = {(a, b) for a in range(60) for b in range(a + 1, 60)
               if a % 7 != b % 7 and 100 * len(made[a] & made[b]) >= 80 * len(made[a] | made[b])
               and any((g + a) % 3 and (g + b) % 3 for g in (1, 2))}
    assert similar and similar <= set(found) and all(a < b and a % 7 != b % 7 for a, b in found)


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.schema == docs.schema
    rows = [(i, r[1]) for i, r in enumerate(documents())]
    with_words = {c for i, n, c in groups(rows, 5, 80) if n}
    texts = [r.text for r in kept.collect()]
    assert sum(bool(t and t.split()) for t in texts) == len(with_words)
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0


def digests(rows, length):
    seen = Counter()
    for _, text in rows:
        data = (text or "").encode()
        seen.update(data[i:i + length] for i in range(len(data) - length + 1))
    out = []
    for row, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen[data[i:i + length]] > 1:
                gone[i:i + length] = b"x" * length
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = len(re.findall(rb"x+", bytes(gone)))
        out.append((row, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard", [8000, 3])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, shard):
    whole = passages.repeated_spans
    monkeypatch.setattr(passages, "repeated_spans", lambda *a: whole(*a, shard=shard))
    docs = spark.createDataFrame(documents(), SCHEMA)
    for length in (400, 100):
        got = sorted((tuple(r) for r in passages.repeat_digests(docs, length=length).collect()), key=repr)
        assert got == digests([(r[0], r[1]) for r in documents()], length)


def test_cut_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    kept = passages.without_repeats(docs, length=400)
    assert kept.schema == docs.schema
    texts = {r.doc_id: r.text for r in kept.collect()}
    copied = [i for i in range(6) if len(documents()[i][1].encode()) >= 400]
    assert copied and not set(copied) & set(texts)
    assert texts[66].split()[:15] == documents()[66][1].split()[:15] and len(texts[66]) < len(documents()[66][1])
    assert passages.repeat_digests(docs.limit(0)).count() == 0
