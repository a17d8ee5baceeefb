"""Rankers judged on rows they were not fitted to, graded pairs and feature selection."""

from __future__ import annotations

import math
import random

import pytest
from comparing import duck
from pyspark.sql import functions as F

from quarry.models.adarank import adarank
from quarry.operators.profile import select_features
from quarry.operators.ranking import pairwise_differences, scorer
from quarry.plans import letor, rankers, ranking

SCHEMA = "row_id long, qid long, label int, f array<double>"


def rows(seed: int, lean: float) -> list[tuple]:
    """Made-up listings whose clicks follow the first feature by ``lean`` and the second by the rest."""
    rng = random.Random(seed)
    out = []
    for i in range(160):
        x = [rng.random() for _ in range(4)]
        out.append((i, i // 8, int(lean * x[0] + (1 - lean) * x[1] + 0.2 * rng.random() > 0.72), x))
    return out


def mean_ndcg(table, coef, k=None):
    groups = {}
    for row, qid, label, x in table:
        groups.setdefault(qid, []).append((-sum(a * b for a, b in zip(coef, x)), row, label))
    gain = lambda labels: sum((2 ** y - 1) / math.log2(i + 2) for i, y in enumerate(labels[:k]))
    values = {}
    for qid, found in groups.items():
        best = gain(sorted((y for *_, y in found), reverse=True))
        values[qid] = gain([y for *_, y in sorted(found)]) / best if best else 0.0
    return values


def boosted(train, held, k=None, patience=3):
    """AdaRank in plain Python, saving the coefficients that do best on ``held``."""
    single = [mean_ndcg(train, [float(i == f) for i in range(4)], k) for f in range(4)]
    weights = dict.fromkeys(single[0], 1 / len(single[0]))
    coef, saved, best, kept, stall = [0.0] * 4, -9.0, -9.0, None, 0
    for n in range(1, 101):
        sums = [sum(weights[q] * v for q, v in e.items()) for e in single]
        f = max(range(4), key=lambda i: (sums[i], -i))
        coef[f] += 0.5 * math.log((1 + sums[f]) / max(1 - sums[f], 1e-12))
        now, later = mean_ndcg(train, coef, k), mean_ndcg(held, coef, k)
        mean, judged = sum(now.values()) / len(now), sum(later.values()) / len(later)
        stall += 1
        if judged > saved + 1e-4:
            saved, kept, stall = judged, list(coef), 0
        if mean > best + 1e-4:
            best = mean
        elif stall >= patience:
            break
        total = sum(math.exp(-v) for v in now.values())
        weights = {q: math.exp(-v) / total for q, v in now.items()}
    return kept, n, saved


def test_validation_rows_decide_which_coefficients_are_saved(spark):
    train, held = rows(9, 0.5), rows(109, 0.1)
    tables = [spark.createDataFrame(t, SCHEMA) for t in (train, held)]
    model = adarank(tables[0], "qid", "row_id", "label", "f", 4, patience=3, metric=scorer("ndcg"), validation=tables[1])
    kept, rounds, saved = boosted(train, held)
    assert model.coef == pytest.approx(kept) and model.rounds == rounds and model.best_score == pytest.approx(saved)
    assert kept != boosted(train, train)[0]


def test_any_function_can_be_the_metric(spark):
    def first_hit(df, group, score, tiebreak, label):
        """1 for groups whose best row is labelled."""
        best = F.max_by(label, F.struct(score, -F.col(tiebreak)))
        return df.groupBy(*group).agg(best.cast("double").alias("value"))

    train = spark.createDataFrame(rows(3, 1.0), SCHEMA)
    by_function = adarank(train, "qid", "row_id", "label", "f", 4, max_rounds=3, metric=first_hit)
    by_scorer = adarank(train, "qid", "row_id", "label", "f", 4, max_rounds=3, metric=scorer("dcg", k=1))
    assert by_function == by_scorer and by_function.coef[0] > 0


@pytest.mark.parametrize("block", [100_000, 3])
def test_pairs_of_all_grades_equal_brute_force(spark, block):
    rng = random.Random(4)
    table = [(i, i % 3 // 2, rng.choice([-1, 0, 1, 2, None]), [float(i), rng.random()]) for i in range(40)]
    expected = []
    for q in (0, 1):
        group = [r for r in table if r[1] == q]
        n = len(group)
        for i, a in enumerate(group):
            for j, b in enumerate(group[i + 1:], i + 1):
                if None not in (a[2], b[2]) and a[2] != b[2]:
                    sign = 1 if a[2] > b[2] else -1
                    turn = sign * (-1) ** (i * n - i * (i + 1) // 2 + j - i - 1)
                    expected.append((q, a[0], b[0], [turn * (x - y) for x, y in zip(a[3], b[3])], sign * turn))
    found = pairwise_differences(spark.createDataFrame(table, SCHEMA), "qid", "row_id", "label", "f", block=block)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_features_like_a_dropped_one_stay(spark):
    # a and b are alike, b and c are alike, but a and c are not; d mirrors a.
    angle = math.acos(0.985)
    points = [(math.cos(t), math.sin(t)) for t in (i * math.pi / 50 for i in range(100))]
    table = [(x, x * math.cos(angle) + y * math.sin(angle), x * math.cos(2 * angle) + y * math.sin(2 * angle), -3 * x, 1.0,
              None, float("nan")) for x, y in points]
    df = spark.createDataFrame(table, "a double, b double, c double, d double, e double, f double, g double")
    assert select_features(df, df.columns) == [
        ("a", "kept", None), ("b", "redundant", "a"), ("c", "kept", None), ("d", "redundant", "a"),
        *((c, "constant", None) for c in "efg")]


def test_rankers_are_compared_on_later_listings(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table = {r.ranker: r for r in rankers.heldout_ranker_comparison(spark, folder).collect()}
    assert set(table) == {"pointwise", "pairwise", "listwise", "logged"} and all(0 <= r.mean_ndcg <= 1 for r in table.values())
    con = duck(folder)
    con.execute(f"CREATE OR REPLACE VIEW clicklog AS SELECT * FROM '{folder}/clicklog_heldout.parquet'")
    listings, mean = con.execute(f"SELECT listings, mean_ndcg FROM ({ranking.LOGGED_ORDER_NDCG_SQL})").fetchone()
    assert table["logged"].mean_ndcg == pytest.approx(mean) and {r.listings for r in table.values()} == {listings}


def test_the_run_file_lists_each_query_best_first(spark, data_root, tmp_path):
    run = letor.letor_adarank_run(spark, f"{data_root}/odd", path=str(tmp_path / "run"))
    found = sorted(run.collect(), key=lambda r: (r.qid, r["rank"]))
    assert [(r["rank"] == 1) for r in found] == [i == 0 or found[i - 1].qid != r.qid for i, r in enumerate(found)]
    assert all(a.score >= b.score for a, b in zip(found, found[1:]) if a.qid == b.qid)
    lines = [line for part in sorted((tmp_path / "run").glob("part-*")) for line in part.read_text().splitlines()]
    assert lines == [r.line for r in found]
    assert all(float(line.split()[4]) == r.score for line, r in zip(lines, found))
