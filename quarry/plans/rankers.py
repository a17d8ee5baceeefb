"""Ranker jobs on the click log: weak single-feature rankers, AdaRank, the
pointwise, pairwise and embedding rankers, and the experiments comparing them.

Every experiment draws the click-balanced sample (each click plus the row
shown just before it in its listing), scales each feature row to unit length,
fits once, and reports mean nDCG@5 over real listings on the sample and on
all rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.adarank import adarank as fit_adarank, single_feature_ndcg as _sf_ndcg
from quarry.models.learners import (fit_interaction, fit_pairwise, fit_pointwise, score_linear,
                                    score_pointwise)
from quarry.operators.ordering import dense_codes
from quarry.operators.ranking import balanced_sample, exp_gain, mean_ndcg, ndcg, scorer
from quarry.plans.ranking import with_features
from quarry.sources.tables import FEATURES, read_table
from quarry.workspace import cut_lineage

Q, ROW = "listing_id", "row_id"
N = len(FEATURES)


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clicklog")


def scaled_rows(clicks: DataFrame) -> DataFrame:
    """(row_id, listing_id, clicked, doc_rank, features) with unit-length feature rows."""
    return with_features(clicks, scaled=True).select(ROW, Q, "clicked", "doc_rank", "features")


def training_sample(rows: DataFrame) -> DataFrame:
    """The click-balanced sample of scaled rows, materialized once for every fit.

    The sample is drawn on the narrow (row_id, listing_id, clicked) columns and
    the feature vectors are joined back on the unique row_id afterwards.
    """
    picked = balanced_sample(rows.select(ROW, Q, "clicked"), Q, ROW, "clicked")
    wide = rows.drop(Q, "clicked")
    return cut_lineage(picked.join(wide, ROW).select(*rows.columns, "role"))


def split_ndcg(scored: DataFrame, k: int = 5) -> DataFrame:
    """(listings, mean_ndcg) of a scored table, queries being real listing ids."""
    return mean_ndcg(ndcg(scored, Q, "score", ROW, exp_gain("clicked"), k), Q)


def _report(sample_scored: DataFrame, all_scored: DataFrame) -> DataFrame:
    return (split_ndcg(sample_scored).select(F.lit("sample").alias("split"), "listings", "mean_ndcg")
            .unionByName(split_ndcg(all_scored).select(F.lit("all").alias("split"), "listings",
                                                       "mean_ndcg")))


# ----------------------------------------------------------- weak rankers

def single_feature_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """(fid, listing_id, ndcg): nDCG@10 of every listing ranked by each single feature."""
    rows = with_features(_clicks(spark, data_dir)).select(ROW, Q, "clicked", "features")
    return _sf_ndcg(rows, Q, ROW, "clicked", "features", 10)


def adarank_first_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature the first boosting round picks and the weight it gets."""
    e = single_feature_ndcg(spark, data_dir)
    per = e.groupBy("fid").agg(F.avg("ndcg").alias("mean_ndcg"),
                               F.sum(1.0 + F.col("ndcg")).alias("sp"),
                               F.sum(1.0 - F.col("ndcg")).alias("sm"))
    best = per.orderBy(F.desc("mean_ndcg"), F.asc("fid")).limit(1)
    return best.select("fid", "mean_ndcg",
                       (0.5 * F.log(F.col("sp") / F.greatest(F.col("sm"), F.lit(1e-12)))).alias("alpha"))


def _coef_table(spark: SparkSession, coef: list[float], rounds: int) -> DataFrame:
    return spark.createDataFrame([(i, float(c), rounds) for i, c in enumerate(coef)],
                                 "fid int, coef double, rounds int")


def adarank(spark: SparkSession, data_dir: str) -> DataFrame:
    """AdaRank over every listing of the log (nDCG@10, at most 100 rounds, patience 10)."""
    rows = with_features(_clicks(spark, data_dir)).select(ROW, Q, "clicked", "features")
    model = fit_adarank(rows, Q, ROW, "clicked", "features", N)
    return _coef_table(spark, model.coef, model.rounds)


def adarank_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """(fid, coef, rounds, valid_ndcg) of AdaRank over whole listings, saved by its nDCG on later listings."""
    rows, later = (with_features(read_table(spark, data_dir, t)).select(ROW, Q, "clicked", "features")
                   for t in ("clicklog", "clicklog_heldout"))
    model = fit_adarank(rows, Q, ROW, "clicked", "features", N, metric=scorer("ndcg"), validation=later)
    return _coef_table(spark, model.coef, model.rounds).withColumn("valid_ndcg", F.lit(float(model.best_score)))


# -------------------------------------------------------- learned rankers

def fitted_rankers(sample: DataFrame) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The pointwise, pairwise and listwise rankers, each fitted once on ``sample``.

    Each entry adds ``score`` to any table with scaled ``features``; nothing is
    fitted to the rows it scores.
    """
    trees = fit_pointwise(sample, "features", "clicked")
    margin = fit_pairwise(sample, Q, ROW, "clicked", "features", tiebreak="role")
    boosted = fit_adarank(sample, Q, ROW, "clicked", "features", N).coef
    return {"pointwise": lambda rows: score_pointwise(trees, rows, "features"),
            "pairwise": lambda rows: score_linear(rows, "features", margin),
            "listwise": lambda rows: score_linear(rows, "features", boosted)}


def pointwise_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, listing_id, score) from gradient-boosted trees fitted on the balanced sample."""
    rows = scaled_rows(_clicks(spark, data_dir))
    model = fit_pointwise(training_sample(rows), "features", "clicked")
    return score_pointwise(model, rows, "features").select(ROW, Q, "score")


def pairwise_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, listing_id, score): margins of a hinge-loss ranker fitted on within-listing
    pairs."""
    rows = scaled_rows(_clicks(spark, data_dir))
    coef = fit_pairwise(training_sample(rows), Q, ROW, "clicked", "features", tiebreak="role")
    return score_linear(rows, "features", coef).select(ROW, Q, "score")


def _coded(clicks: DataFrame) -> DataFrame:
    rows = clicks.select(ROW, Q, "doc_id", "clicked", "doc_rank")
    return cut_lineage(dense_codes(dense_codes(rows, Q, ROW, "listing_no"), "doc_id", ROW, "doc_no"))


def _interaction(clicks: DataFrame) -> DataFrame:
    coded = _coded(clicks)
    predict = fit_interaction(coded, "listing_no", "doc_no", "clicked", "doc_rank")
    return predict(coded).withColumnRenamed("prediction", "score")


def interaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, listing_id, score): predicted logged position from listing and document factors."""
    return _interaction(_clicks(spark, data_dir)).select(ROW, Q, "score")


# ------------------------------------------------------------ experiments

def _pointwise_report(rows: DataFrame, sample: DataFrame) -> DataFrame:
    model = fit_pointwise(sample, "features", "clicked")
    return _report(score_pointwise(model, sample, "features"), score_pointwise(model, rows, "features"))


def _pairwise_report(rows: DataFrame, sample: DataFrame) -> DataFrame:
    coef = fit_pairwise(sample, Q, ROW, "clicked", "features", tiebreak="role")
    return _report(score_linear(sample, "features", coef), score_linear(rows, "features", coef))


def _listwise_report(rows: DataFrame, sample: DataFrame) -> DataFrame:
    model = fit_adarank(sample, Q, ROW, "clicked", "features", N)
    return _report(score_linear(sample, "features", model.coef),
                   score_linear(rows, "features", model.coef))


def pointwise_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(split, listings, mean_ndcg) of the pointwise ranker on the sample and on all rows."""
    rows = scaled_rows(_clicks(spark, data_dir))
    return _pointwise_report(rows, training_sample(rows))


def pairwise_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(split, listings, mean_ndcg) of the pairwise ranker on the sample and on all rows."""
    rows = scaled_rows(_clicks(spark, data_dir))
    return _pairwise_report(rows, training_sample(rows))


def listwise_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(split, listings, mean_ndcg) of AdaRank fitted on the sample, on the sample and on all
    rows."""
    rows = scaled_rows(_clicks(spark, data_dir))
    return _listwise_report(rows, training_sample(rows))


def ranker_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three rankers fitted on one shared sample and scaling, side by side."""
    rows = scaled_rows(_clicks(spark, data_dir))
    sample = training_sample(rows)
    parts = [(name, fn(rows, sample)) for name, fn in
             (("pointwise", _pointwise_report), ("pairwise", _pairwise_report),
              ("listwise", _listwise_report))]
    out = None
    for name, part in parts:
        part = part.select(F.lit(name).alias("ranker"), "split", "listings", "mean_ndcg")
        out = part if out is None else out.unionByName(part)
    return out


def heldout_ranker_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ranker, listings, mean_ndcg) on later listings: three rankers fitted on the click log, and the logged order."""
    rankers = fitted_rankers(training_sample(scaled_rows(_clicks(spark, data_dir))))
    rankers["logged"] = lambda rows: rows.withColumn("score", -F.col("doc_rank").cast("double"))
    later = cut_lineage(scaled_rows(read_table(spark, data_dir, "clicklog_heldout")))
    parts = [split_ndcg(score(later)).select(F.lit(name).alias("ranker"), "listings", "mean_ndcg")
             for name, score in rankers.items()]
    return reduce(DataFrame.unionByName, parts)


def embedding_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit listing and document factors to logged positions; report MAE and nDCG@5."""
    scored = cut_lineage(_interaction(_clicks(spark, data_dir)))
    gain = F.pow(F.lit(2.0), F.col("doc_rank").cast("double")) - 1.0
    per = ndcg(scored, Q, "score", ROW, gain, 5)
    mae = scored.agg(F.avg(F.abs(F.col("score") - F.col("doc_rank")))).first()[0]
    quality = per.agg(F.count(F.lit(1)).alias("listings"), F.avg("ndcg").alias("mean_ndcg"))
    return quality.select("listings", F.lit(mae).cast("double").alias("mae"), "mean_ndcg")


# ----------------------------------------- the same results as SQL (DuckDB), for tests

_F = ", ".join(f"CASE WHEN {f} IS NULL OR {f}::VARCHAR = 'nan' THEN 0.0 ELSE {f} END" for f in FEATURES)

SINGLE_FEATURE_NDCG_SQL = f"""
WITH v AS (SELECT row_id, listing_id, clicked, [{_F}] AS f FROM clicklog),
l AS (SELECT row_id, listing_id, clicked, unnest(range(45)) AS fid, unnest(f) AS x FROM v),
r AS (SELECT *, row_number() OVER (PARTITION BY fid, listing_id ORDER BY x DESC, row_id) AS rk FROM l),
d AS (SELECT fid, listing_id, sum(CASE WHEN rk <= 10 THEN (pow(2, clicked) - 1) / log2(rk + 1) ELSE 0 END) AS dcg FROM r GROUP BY 1, 2),
i AS (SELECT listing_id, sum(CASE WHEN irk <= 10 THEN (pow(2, clicked) - 1) / log2(irk + 1) ELSE 0 END) AS idcg
      FROM (SELECT listing_id, clicked, row_number() OVER (PARTITION BY listing_id ORDER BY clicked DESC) AS irk FROM clicklog) GROUP BY 1)
SELECT fid::INTEGER AS fid, d.listing_id, CASE WHEN idcg = 0 THEN 0.0 ELSE dcg / idcg END AS ndcg
FROM d JOIN i ON d.listing_id = i.listing_id
"""

ADARANK_FIRST_ROUND_SQL = "WITH e AS (" + SINGLE_FEATURE_NDCG_SQL + """),
p AS (SELECT fid, avg(ndcg) AS mean_ndcg, sum(1 + ndcg) AS sp, sum(1 - ndcg) AS sm FROM e GROUP BY fid)
SELECT fid, mean_ndcg, 0.5 * ln(sp / greatest(sm, 1e-12)) AS alpha FROM p ORDER BY mean_ndcg DESC, fid LIMIT 1
"""
