"""Listwise boosting (AdaRank) of single features into a linear ranker.

The per-(feature, query) metric table is computed once with Spark and
persisted; each boosting round is then one grouped aggregate over that table
(to pick a feature) and one scoring pass over the rows (to re-weight queries).
Only the feature totals and the coefficient vector visit the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.vectors import dot
from quarry.operators.ranking import Scorer, clean_score, exp_gain, ideal_dcg
from quarry.workspace import cut_lineage


def _ndcg_from(ranked: DataFrame, keys: list[str], ideal: DataFrame, group: str,
               rank: str, gain: str) -> DataFrame:
    d = ranked.groupBy(*keys).agg(F.sum(F.col(gain) / F.log2(F.col(rank) + 1.0)).alias("dcg"))
    out = d.join(ideal, group)
    return out.select(*keys, F.coalesce(F.try_divide("dcg", "idcg"), F.lit(0.0)).alias("ndcg"))


def single_feature_ndcg(rows: DataFrame, group: str, order: str, label: str, features: str,
                        k: int = 10) -> DataFrame:
    """(fid, group, ndcg): nDCG@k of every group when ranked by each single feature.

    Rows are unpivoted to (fid, value) and each (fid, group) keeps its top k
    by a windowed row_number, which Spark limits per map task before the
    shuffle.  The ideal DCG depends only on the labels and is computed once
    per group.
    """
    long = rows.select(group, order, exp_gain(label).alias("__gain"),
                       F.posexplode(features).alias("fid", "__v"))
    w = Window.partitionBy("fid", group).orderBy(F.desc_nulls_last(clean_score("__v")), F.asc(order))
    top = long.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k)
    ideal = ideal_dcg(rows, group, exp_gain(label), k, "idcg")
    out = _ndcg_from(top, ["fid", group], ideal, group, "__rank", "__gain")
    return out.select(F.col("fid").cast("int").alias("fid"), group, "ndcg")


def _round_totals(weak: DataFrame, now: DataFrame, keys: list[str]) -> tuple[dict[int | None, float], dict[int, float]]:
    """One pass over the groups' current values: (means, features' weighted values).

    Weights are exp(-value) normalized over the training groups.  Validation
    groups match no feature, so their mean stands under None.
    """
    cur = F.col("__now")
    totals = (now.withColumnRenamed("value", "__now").join(weak, keys, "left")
                 .groupBy("fid").agg(F.sum(F.exp(-cur) * F.col("value")).alias("s"),
                                     F.sum(F.exp(-cur)).alias("z"), F.avg(cur).alias("mean"))
                 .collect())
    return ({r["fid"]: r["mean"] for r in totals},
            {r["fid"]: r["s"] / r["z"] for r in totals if r["fid"] is not None})


def feature_weight(weighted: float, weight_sum: float) -> float:
    """0.5 * ln(sum w(1 + E) / sum w(1 - E)), the denominator floored at 1e-12."""
    return 0.5 * math.log((weight_sum + weighted) / max(weight_sum - weighted, 1e-12))


@dataclass
class AdaRankModel:
    coef: list[float]
    rounds: int
    best_score: float


def adarank(rows: DataFrame, group: str, order: str, label: str, features: str, n_features: int,
            k: int | None = 10, max_rounds: int = 100, patience: int = 10, tol: float = 1e-4, metric=None,
            validation: DataFrame | None = None) -> AdaRankModel:
    """Fit AdaRank: boost single features, keep the coefficients with the best mean metric.

    Each round picks the feature with the largest query-weighted metric, adds
    its weight to that coefficient, scores the rows and re-weights queries by
    exp(-metric).  The coefficients are saved when their mean beats the saved
    one by more than ``tol``; it is taken over ``validation``, a table with the
    same columns, if there is one.  Training stops after ``max_rounds``, or when
    a round brings the training rows no gain above ``tol`` and is at least the
    ``patience``-th in a row without a save.

    ``metric`` is nDCG@k by default; a ``Scorer`` or any function like it will
    do.  ``best_score`` is the saved coefficients' mean.
    """
    keys = ["__part", group]
    parts = [rows] if validation is None else [rows, validation]
    data = [p.select(F.lit(i).alias("__part"), group, order, label, features) for i, p in enumerate(parts)]
    data = cut_lineage(data[0] if validation is None else data[0].unionByName(data[1]))
    metric = metric or Scorer("ndcg", k=k)
    if isinstance(metric, Scorer):
        metric = metric.prepared(data, keys, order, label)
    single = data.where("__part = 0").select(*keys, order, label, F.posexplode(features).alias("fid", "__score"))
    weak = cut_lineage(metric(single, ["fid", *keys], "__score", order, label))
    # Round one weighs every query equally.
    weighted = {r["fid"]: r["s"] for r in weak.groupBy("fid").agg(F.avg("value").alias("s")).collect()}
    coef = [0.0] * n_features
    best = saved = -math.inf
    best_coef, stall, rounds = list(coef), 0, 0
    while rounds < max_rounds and weighted:
        rounds += 1
        fid = min(weighted, key=lambda f: (-weighted[f], f))
        coef[fid] += feature_weight(weighted[fid], 1.0)
        # Read once, from checkpointed inputs: no need to materialize it.
        scored = data.select(*keys, order, label, dot(F.col(features), coef).alias("__score"))
        means, weighted = _round_totals(weak, metric(scored, keys, "__score", order, label), keys)
        mean = means[fid]
        judged = mean if validation is None else means.get(None, 0.0)
        stall += 1
        if judged > saved + tol:
            saved, best_coef, stall = judged, list(coef), 0
        if mean > best + tol:
            best = mean
        elif stall >= patience:
            break
    return AdaRankModel(best_coef, rounds, saved)
