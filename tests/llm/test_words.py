"""Token ids, spelling variants and periodic runs against the tokenizer and brute force."""

from __future__ import annotations

import itertools
import os
import random
import re
from array import array
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import SCHEMA, documents

from quarry.llm import bpe, jobs, periodic, spelling

ROWS = documents()
# Made-up strings that are hard to cut or to put in lower case.
HARD = ["a<|endoftext|>B <|startoftext|>", "՘a࢏ b", "It's 'THEY'LL 12² ΣΑΣ İx", "éẛ̣ x\x1c\x85y",
        "\U0001f600\U00016ff1᷸", "ab" * 700, "x" * 5000, "ﬁǅŉ ͅ"]


def docs(spark):
    """Documents with columns named like the operators' own."""
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({c: F.lit("x") for c in ("tokens", "word", "n", "runs", "form")})


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_texts_equal_the_tokenizer(spark, vocabulary):
    from tokenizers import Tokenizer

    texts = [r[1] for r in ROWS] + HARD
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1)
    encoded = bpe.encode(table, vocabulary, keep=["i"])
    found = bpe.decode(encoded, vocabulary, keep=["i", "tokens"]).orderBy("i").collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    whole = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [list(array("I", r.tokens)) for r in found] == [e.ids for e in whole]
    assert [r.text for r in found] == [tokenizer.decode(e.ids, skip_special_tokens=False) for e in whole]


def test_short_and_long_words_merge_alike(vocabulary):
    encoder, rng = bpe.encoder(vocabulary), random.Random(5)
    for _ in range(500):
        word = "".join(rng.choice("aeinrst") for _ in range(rng.randrange(1, 60)))
        assert encoder.merged(word) == encoder.merged_long(word)


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts):
    counts = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    others = {w: [v for v in counts if near(v, w)] for w in counts}
    form = {}
    for w, found in others.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    out = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(others[w]), counts.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize("block", [2000, 3])
def test_variants_equal_brute_force(spark, block):
    # Made-up misspellings: chains of ever more frequent forms, ties, capitals, accents, edits at both ends.
    base = {"barometer": 2500, "barometr": 210, "baromet": 20, "barmet": 40, "baromté": 2, "arometer": 2, "barometers": 3,
            "barometerss": 2, "Barometer": 4, "Ébarometer": 2, "zarometer": 9, "abcdefg": 5, "abcdefh": 50, "abcdefi": 50}
    rng = random.Random(2)
    for _ in range(150):
        word = "".join(rng.choice("ab") for _ in range(rng.randrange(6, 10)))
        base[word] = rng.choice([1, 2, 3, 30, 400])
    texts = [" ".join([w] * n) for w, n in base.items()] + [r[1] for r in ROWS] + ["x1barometer2", None, "", "_"]
    table = spark.createDataFrame([(t, "y", 1) for t in texts], "text string, word string, n int")
    found = spelling.spelling_variants(table, block=block)
    assert sorted(tuple(r) for r in found.collect()) == variants(texts)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def runs(words, shortest, times):
    found = []
    for period in range(1, len(words) // times + 1):
        equal = [a == b for a, b in zip(words, words[period:])]
        start = 0
        for same, group in itertools.groupby(equal):
            size = len(list(group))
            length = size + period
            part = words[start:start + length]
            if same and length >= max(shortest, times * period) and not any(
                    part[p:] == part[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start += size
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(1500):
        shortest, times = rng.choice([(24, 3), (6, 3), (4, 2), (5, 2), (9, 4)])
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(1, 12))]
        while len(words) < rng.choice([10, 40, 90]):
            a = rng.randrange(len(words))
            words += words[a:rng.randrange(a, len(words)) + 1] * rng.randrange(1, 5)
        assert periodic.periodic_runs(np.array(words), shortest, times) == runs(words, shortest, times)


def test_repeats_collapse_to_their_first_turn(spark):
    line = "one two three four"
    texts = [f"Say\n{' '.join([line] * 9)} one  two end", "ka " * 400, None, "", " \n", "a b c", "ka " * 23] + [r[1] for r in ROWS]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, runs int")
    found = {r.doc_id: r for r in periodic.collapse_repeats(table, keep=["doc_id"]).collect()}
    assert found[0].collapsed == f"Say {line} end" and [tuple(r) for r in found[0].runs] == [(1, 38, 4)]
    assert [found[i].collapsed for i in range(1, 7)] == ["ka", "", "", "", "a b c", " ".join(["ka"] * 23)]
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) < 500:
            assert ([tuple(r) for r in found[i].runs], found[i].n_words) == (runs(words, 24, 3), len(words))
    digest = periodic.repeat_digests(table).where("doc_id < 3").orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in digest] == [(0, 1, 1, 38, 4, 9500), (1, 1, 0, 400, 1, 400000), (2, 0, None, None, None, None)]
    assert periodic.repeat_digests(table.limit(0)).count() == 0


def test_encoding_job_reads_whole_documents(spark, tmp_path, vocabulary):
    docs(spark).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.encoded_documents(spark, str(tmp_path), vocabulary)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    encoded = bpe.encode(docs(spark), vocabulary, keep=["doc_id"], out="ids").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long"), F.sha2("ids", 256))
    assert sorted(map(tuple, found.drop("decoded_sha256").collect()), key=repr) == sorted(map(tuple, encoded.collect()), key=repr)
