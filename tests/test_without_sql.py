"""Queries SQL cannot state exactly: sketches, exports, decoding, models, streams."""

from __future__ import annotations

import glob
import json
import math
import os
import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from quarry.models.adarank import adarank, single_feature_ndcg
from quarry.plans import catalog, clicks, rankers, ranking
from quarry.sources.tables import FEATURES, read_table
from quarry.workspace import fresh_dir


def _clicklog(root, scale="sf0.01"):
    return pd.read_parquet(f"{root}/{scale}/clicklog.parquet")


def test_quantiles_are_within_one_percent_of_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r["feature"]: r for r in clicks.approx_feature_quantiles(spark, folder).collect()}
    pdf = _clicklog(data_root)
    for f in FEATURES:
        vals = np.sort(pdf[f].dropna().to_numpy())
        vals = vals[~np.isnan(vals)]
        assert got[f]["n_values"] == len(vals)
        for p, key in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            q = got[f][key]
            ranks = np.nonzero(vals == q)[0]
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - p * len(vals))) <= 0.01 * len(vals) + 1


def test_approximate_listing_count(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = clicks.listing_count(spark, folder).first()["listings"]
    approx = clicks.approx_listing_count(spark, folder).first()["listings"]
    assert abs(approx - exact) <= 0.02 * exact


def _png(width, height, ctype, depth=8, interlace=0, bad_crc=False, short=False, tail=b""):
    samples = {0: 1, 2: 3, 4: 2, 6: 4}[ctype]
    row = 1 + (width * samples * depth + 7) // 8
    raw = bytes(row * height - (1 if short else 0))

    def chunk(kind, data, good=True):
        crc = zlib.crc32(kind + data) & 0xFFFFFFFF
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", crc if good else crc ^ 1)
    ihdr = struct.pack(">IIBBBBB", width, height, depth, ctype, 0, 0, interlace)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw), not bad_crc)
            + chunk(b"IEND", b"") + tail)


def test_volume_items_against_python_json(spark, data_root):
    folder = f"{data_root}/odd"
    items = catalog.volume_items(spark, folder).withColumn("link_keys", F.map_keys("image_links"))
    got = {(r["response_id"], r["pos"]): r for r in items.collect()}
    expected = {}
    for r in read_table(spark, folder, "volumes").collect():
        try:
            doc = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            doc = None
        if isinstance(doc, dict) and isinstance(doc.get("items"), list):
            for pos, item in enumerate(doc["items"]):
                expected[(r["response_id"], pos)] = item
    assert set(got) == set(expected)
    for k, item in expected.items():
        info = item.get("volumeInfo") or {}
        row = got[k]
        assert row["volume_id"] == item.get("id")
        assert row["title"] == info.get("title")
        assert (list(row["authors"]) if row["authors"] is not None else None) == info.get("authors")
        links = info.get("imageLinks")
        # Collected maps become dicts without order, so the order is read with map_keys.
        assert (list(row["link_keys"]) if row["link_keys"] is not None else None) == (
            list(links) if links is not None else None)
        assert (dict(row["image_links"]) if row["image_links"] is not None else None) == links


def test_trec_run_file(spark, data_root):
    folder = f"{data_root}/sf0.01"
    path = fresh_dir(spark, "trec")
    out = ranking.trec_run_lines(spark, folder, path=path)
    rows = out.collect()
    assert len(rows) == len(_clicklog(data_root))
    for r in rows[:200]:
        parts = r["line"].split(" ")
        assert parts[1] == "Q0" and parts[5] == "exp" and int(parts[3]) == r["rank"]
        score = float(parts[4])
        assert (math.isnan(score) and (r["score"] is None or math.isnan(r["score"]))) or score == r["score"]
    lines = []
    for f in sorted(glob.glob(os.path.join(path.replace("file:", ""), "part-*"))):
        lines += [line.split(" ") for line in open(f).read().splitlines()]
    seen, last = set(), None
    for qid, _, _, rank, *_ in lines:
        if qid != last:
            assert qid not in seen
            seen.add(qid)
            last, prev = qid, 0
        assert int(rank) == prev + 1
        prev = int(rank)


def _adarank_numpy(x, y, qid, k=10, max_rounds=100, patience=10, tol=1e-4):
    """Plain NumPy AdaRank over in-memory arrays, for cross-checking small inputs."""
    groups = {q: np.nonzero(qid == q)[0] for q in np.unique(qid)}

    def ndcg_of(score, idx):
        order = idx[np.lexsort((idx, -score[idx]))][:k]
        gains = 2.0 ** y[order] - 1
        dcg = np.sum(gains / np.log2(np.arange(2, len(order) + 2)))
        ideal = np.sort(2.0 ** y[idx] - 1)[::-1][:k]
        idcg = np.sum(ideal / np.log2(np.arange(2, len(ideal) + 2)))
        return dcg / idcg if idcg > 0 else 0.0
    qs = sorted(groups)
    e = np.array([[ndcg_of(x[:, f], groups[q]) for q in qs] for f in range(x.shape[1])])
    w = np.full(len(qs), 1.0 / len(qs))
    coef = np.zeros(x.shape[1])
    best, best_coef, stall, rounds = -np.inf, coef.copy(), 0, 0
    while rounds < max_rounds:
        rounds += 1
        s = e @ w
        f = int(np.argmax(s))
        coef[f] += 0.5 * math.log((w.sum() + s[f]) / max(w.sum() - s[f], 1e-12))
        m = np.array([ndcg_of(x @ coef, groups[q]) for q in qs])
        if m.mean() > best + tol:
            best, best_coef, stall = m.mean(), coef.copy(), 0
        else:
            stall += 1
            if stall >= patience:
                break
        w = np.exp(-m) / np.exp(-m).sum()
    return best_coef, rounds


def test_adarank_matches_numpy(spark):
    rng = np.random.default_rng(3)
    n, d = 240, 6
    qid = np.repeat(np.arange(20), 12)
    x = rng.normal(size=(n, d))
    y = (x[:, 2] + 0.7 * x[:, 4] + rng.normal(scale=0.8, size=n) > 1.0).astype(int)
    rows = spark.createDataFrame(pd.DataFrame({
        "row_id": np.arange(n), "qid": qid, "label": y, "f": [list(map(float, r)) for r in x]}))
    model = adarank(rows, "qid", "row_id", "label", "f", d)
    coef, rounds = _adarank_numpy(x, y, qid)
    assert model.rounds == rounds
    assert np.allclose(model.coef, coef, atol=1e-9)


def test_first_boosting_round_worked_example(spark):
    rows = [(0, 1, 1, [2.0, 1.0]), (1, 1, 0, [1.0, 2.0]), (2, 2, 1, [2.0, 1.0]), (3, 2, 0, [1.0, 2.0]),
            (4, 3, 1, [1.0, 5.0]), (5, 3, 0, [2.0, 1.0])]
    df = spark.createDataFrame(rows, "row_id long, qid long, label int, f array<double>")
    e = single_feature_ndcg(df, "qid", "row_id", "label", "f", 10)
    means = {r["fid"]: r["m"] for r in e.groupBy("fid").agg(F.avg("ndcg").alias("m")).collect()}
    assert round(means[0], 6) == 0.876977 and round(means[1], 6) == 0.753953
    model = adarank(df, "qid", "row_id", "label", "f", 2, max_rounds=1)
    assert [round(c, 6) for c in model.coef] == [1.362521, 0.0] and model.rounds == 1


@pytest.fixture(scope="module")
def logged(spark, data_root):
    return ranking.logged_order_ndcg(spark, f"{data_root}/sf0.01").first()["mean_ndcg"]


def _mean_ndcg(spark, data_root, scores):
    click = read_table(spark, f"{data_root}/sf0.01", "clicklog").select("row_id", "clicked")
    return rankers.split_ndcg(scores.join(click, "row_id")).first()["mean_ndcg"]


@pytest.mark.parametrize("job", [rankers.pointwise_scores, rankers.pairwise_scores])
def test_learned_rankers_beat_the_logged_order(spark, data_root, logged, job):
    scores = job(spark, f"{data_root}/sf0.01")
    assert scores.where(F.col("score").isNull() | F.isnan("score")).count() == 0
    assert _mean_ndcg(spark, data_root, scores) >= logged + 0.05


def test_embedding_ranker_explains_positions(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = rankers.interaction_scores(spark, folder)
    pos = read_table(spark, folder, "clicklog").select("row_id", "doc_rank")
    r = scores.join(pos, "row_id").agg(F.avg((F.col("score") - F.col("doc_rank")) ** 2).alias("mse"),
                                       F.var_pop("doc_rank").alias("var")).first()
    assert r["mse"] < r["var"]
    exp = rankers.embedding_experiment(spark, folder).first()
    ranks = _clicklog(data_root)["doc_rank"]
    assert exp["mae"] < (ranks - ranks.median()).abs().mean()
    assert 0.0 <= exp["mean_ndcg"] <= 1.0


def test_listwise_experiment_and_comparison(spark, data_root, logged):
    folder = f"{data_root}/sf0.01"
    listwise = {r["split"]: r for r in rankers.listwise_experiment(spark, folder).collect()}
    table = rankers.ranker_comparison(spark, folder).collect()
    assert len(table) == 6
    for r in table:
        assert 0.0 <= r["mean_ndcg"] <= 1.0
        if r["ranker"] == "listwise":
            assert r["mean_ndcg"] == pytest.approx(listwise[r["split"]]["mean_ndcg"])
        elif r["split"] == "all":
            assert r["mean_ndcg"] >= logged + 0.05
    for split in ("sample", "all"):
        assert len({r["listings"] for r in table if r["split"] == split}) == 1
