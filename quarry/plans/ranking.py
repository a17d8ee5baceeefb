"""Click-log ranking jobs: ranks, top-k, DCG/nDCG, pairwise accuracy, runs,
dense ids, click-balanced samples, pair differences and scaled features.

A query is a listing_id with all of its rows, wherever they lie in the log.
Scores rank descending with NULL and NaN last and ties to the smaller row_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import assemble, dot, with_unit_length
from quarry.operators.ordering import dense_codes
from quarry.operators.ranking import (balanced_sample, exp_gain, mean_ndcg, ndcg,
                                      pairwise_accuracy as _pairwise_accuracy,
                                      pairwise_differences as _pair_diffs, rank_within, runs, top_k)
from quarry.sources.sinks import write_lines
from quarry.sources.tables import FEATURES, read_table
from quarry.workspace import fresh_dir

Q, ROW = "listing_id", "row_id"
LINEAR_MODEL = {"n3": 1.0, "n7": -1.0, "n14": 0.5}


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clicklog")


def listing_ndcg(clicks: DataFrame, score: str, k: int = 5) -> DataFrame:
    """(listing_id, dcg, idcg, ndcg) at k, ranking by ``score`` and judging by clicks."""
    return ndcg(clicks, Q, score, ROW, exp_gain("clicked"), k)


def with_features(clicks: DataFrame, scaled: bool = False) -> DataFrame:
    """Adds ``features``: n0..n44 as one array, NULL/NaN as 0, optionally unit length."""
    out = clicks.withColumn("features", assemble(FEATURES))
    return with_unit_length(out, "features") if scaled else out


# -------------------------------------------------------------------- jobs

def rank_within_listing(spark: SparkSession, data_dir: str, score: str = "n3") -> DataFrame:
    """(listing_id, row_id, score, rank) of every row, best score first."""
    ranked = rank_within(_clicks(spark, data_dir), Q, score, ROW)
    return ranked.select(Q, ROW, F.col(score).alias("score"), F.col("rank").cast("int"))


def top5_per_listing(spark: SparkSession, data_dir: str, score: str = "n3", k: int = 5) -> DataFrame:
    """(listing_id, row_id, doc_id, rank) of each listing's five best-scored rows."""
    top = top_k(_clicks(spark, data_dir), Q, score, ROW, k)
    return top.select(Q, ROW, "doc_id", F.col("rank").cast("int"))


def listing_ndcg_at5(spark: SparkSession, data_dir: str, score: str = "n3") -> DataFrame:
    """(listing_id, dcg, idcg, ndcg) at 5, ranking by the score and judging by clicks."""
    return listing_ndcg(_clicks(spark, data_dir), score).select(Q, "dcg", "idcg", "ndcg")


def mean_ndcg_at5(spark: SparkSession, data_dir: str, score: str = "n3") -> DataFrame:
    """(listings, mean_ndcg): mean nDCG@5 over listings for the score column."""
    return mean_ndcg(listing_ndcg(_clicks(spark, data_dir), score), Q)


def logged_order_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nDCG@5 of the logged order (score = -doc_rank), the baseline for rankers."""
    clicks = _clicks(spark, data_dir).withColumn("__logged", -F.col("doc_rank").cast("double"))
    return mean_ndcg(listing_ndcg(clicks, "__logged"), Q)


def pairwise_accuracy(spark: SparkSession, data_dir: str, score: str = "n3") -> DataFrame:
    """(pairs, correct, accuracy) over clicked/unclicked pairs within listings."""
    return _pairwise_accuracy(_clicks(spark, data_dir), Q, score, "clicked")


def listing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_no, listing_id, start, stop, length) of runs of consecutive rows of one listing."""
    return runs(_clicks(spark, data_dir), Q, ROW)


def listing_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, listing_id, listing_no, doc_id, doc_no): dense codes by first appearance."""
    clicks = _clicks(spark, data_dir).select(ROW, Q, "doc_id")
    coded = dense_codes(dense_codes(clicks, Q, ROW, "listing_no"), "doc_id", ROW, "doc_no")
    return coded.select(ROW, Q, "listing_no", "doc_id", "doc_no")


def balanced_click_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, role, listing_id, clicked): every click plus the row before it in its listing."""
    s = balanced_sample(_clicks(spark, data_dir).select(ROW, Q, "clicked"), Q, ROW, "clicked")
    return s.select(ROW, "role", Q, "clicked")


def balanced_click_sample_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, role, listing_id, clicked): every click plus the row before it in the whole log."""
    s = balanced_sample(_clicks(spark, data_dir).select(ROW, Q, "clicked"), Q, ROW, "clicked",
                        scope="global")
    return s.select(ROW, "role", Q, "clicked")


def pairwise_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """(listing_id, row_a, row_b, diff, sign) of row pairs with different clicks in a listing."""
    rows = with_features(_clicks(spark, data_dir)).select(ROW, Q, "clicked", "features")
    return _pair_diffs(rows, Q, ROW, "clicked", "features")


def normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, listing_id, label, features) with unit-length feature rows."""
    rows = with_features(_clicks(spark, data_dir), scaled=True)
    return rows.select(ROW, Q, F.col("clicked").alias("label"), "features")


def linear_scores(spark: SparkSession, data_dir: str, model: dict[str, float] | None = None) -> DataFrame:
    """(row_id, listing_id, score) under a fixed linear model of the features."""
    model = model or LINEAR_MODEL
    coef = [model.get(f, 0.0) for f in FEATURES]
    rows = with_features(_clicks(spark, data_dir))
    return rows.select(ROW, Q, dot(F.col("features"), coef).alias("score"))


def trec_run_lines(spark: SparkSession, data_dir: str, score: str = "n3", run_id: str = "exp",
                   path: str | None = None) -> DataFrame:
    """Write the log as a TREC run file, each query's lines together and best first."""
    ranked = rank_within(_clicks(spark, data_dir), Q, score, ROW)
    out = ranked.select(
        F.col(Q).alias("qid"), F.col("rank").cast("int").alias("rank"),
        F.col("doc_id").cast("string").alias("docno"), F.col(score).alias("score"))
    s = F.nanvl(F.col("score"), F.lit(None).cast("double"))
    out = out.withColumn("line", F.concat_ws(
        " ", F.col("qid").cast("string"), F.lit("Q0"), "docno", F.col("rank").cast("string"),
        F.coalesce(s.cast("string"), F.lit("NaN")), F.lit(run_id)))
    path = path or fresh_dir(spark, "trec_run")
    write_lines(out.repartition("qid").sortWithinPartitions("qid", "rank"), "line", path)
    return out


# ----------------------------------------- the same results as SQL (DuckDB), for tests

_SCORE = "CASE WHEN {s}::VARCHAR = 'nan' THEN NULL ELSE {s} END"
_RANK = ("row_number() OVER (PARTITION BY listing_id ORDER BY " + _SCORE +
         " DESC NULLS LAST, row_id)")

RANK_WITHIN_LISTING_SQL = ("SELECT listing_id, row_id, n3 AS score, " + _RANK.format(s="n3")
                           + "::INTEGER AS rank FROM clicklog")

TOP5_PER_LISTING_SQL = ("SELECT listing_id, row_id, doc_id, rank FROM (SELECT *, "
                        + _RANK.format(s="n3") + "::INTEGER AS rank FROM clicklog) WHERE rank <= 5")


def _ndcg_sql(score_expr: str) -> str:
    return f"""
WITH r AS (SELECT listing_id, clicked, row_number() OVER (PARTITION BY listing_id ORDER BY
             CASE WHEN ({score_expr})::VARCHAR = 'nan' THEN NULL ELSE ({score_expr}) END DESC NULLS LAST, row_id) AS rk,
           row_number() OVER (PARTITION BY listing_id ORDER BY clicked DESC) AS irk FROM clicklog),
g AS (SELECT listing_id,
        sum(CASE WHEN rk <= 5 THEN (pow(2, clicked) - 1) / log2(rk + 1) ELSE 0 END) AS dcg,
        sum(CASE WHEN irk <= 5 THEN (pow(2, clicked) - 1) / log2(irk + 1) ELSE 0 END) AS idcg
      FROM r GROUP BY listing_id)
SELECT listing_id, dcg, idcg, CASE WHEN idcg = 0 THEN 0.0 ELSE dcg / idcg END AS ndcg FROM g
"""


LISTING_NDCG_AT5_SQL = _ndcg_sql("n3")
MEAN_NDCG_AT5_SQL = ("SELECT count(*) AS listings, avg(ndcg) AS mean_ndcg FROM ("
                     + _ndcg_sql("n3") + ")")
LOGGED_ORDER_NDCG_SQL = ("SELECT count(*) AS listings, avg(ndcg) AS mean_ndcg FROM ("
                         + _ndcg_sql("-doc_rank::DOUBLE") + ")")

PAIRWISE_ACCURACY_SQL = """
WITH c AS (SELECT listing_id, clicked, CASE WHEN n3 IS NULL OR n3::VARCHAR = 'nan' THEN NULL ELSE n3 END AS s FROM clicklog),
p AS (SELECT a.s AS sa, b.s AS sb FROM c a JOIN c b ON a.listing_id = b.listing_id AND a.clicked = 1 AND b.clicked <> 1)
SELECT count(*) AS pairs,
       count_if(sa IS NOT NULL AND (sb IS NULL OR sa > sb)) AS correct,
       CASE WHEN count(*) = 0 THEN NULL ELSE count_if(sa IS NOT NULL AND (sb IS NULL OR sa > sb)) / count(*) END AS accuracy
FROM p
"""

LISTING_RUNS_SQL = """
WITH o AS (SELECT listing_id, row_number() OVER (ORDER BY row_id) - 1 AS pos,
                  lag(listing_id) OVER (ORDER BY row_id) AS prev FROM clicklog),
s AS (SELECT listing_id, pos AS start FROM o WHERE prev IS NULL OR prev <> listing_id),
n AS (SELECT row_number() OVER (ORDER BY start) AS run_no, listing_id, start,
             coalesce(lead(start) OVER (ORDER BY start), (SELECT count(*) FROM clicklog)) AS stop FROM s)
SELECT run_no, listing_id, start, stop, stop - start AS length FROM n
"""

LISTING_DENSE_IDS_SQL = """
WITH l AS (SELECT listing_id, row_number() OVER (ORDER BY min(row_id)) AS listing_no FROM clicklog GROUP BY listing_id),
d AS (SELECT doc_id, row_number() OVER (ORDER BY min(row_id)) AS doc_no FROM clicklog GROUP BY doc_id)
SELECT c.row_id, c.listing_id, l.listing_no, c.doc_id, d.doc_no
FROM clicklog c JOIN l USING (listing_id) JOIN d USING (doc_id)
"""

BALANCED_CLICK_SAMPLE_SQL = """
WITH o AS (SELECT row_id, listing_id, clicked, lead(clicked) OVER (PARTITION BY listing_id ORDER BY row_id) AS next_clicked FROM clicklog)
SELECT row_id, 'click' AS role, listing_id, clicked FROM o WHERE clicked = 1
UNION ALL
SELECT row_id, 'before' AS role, listing_id, clicked FROM o WHERE next_clicked = 1
"""

BALANCED_CLICK_SAMPLE_GLOBAL_SQL = """
WITH o AS (SELECT row_id, listing_id, clicked, row_number() OVER (ORDER BY row_id) - 1 AS pos FROM clicklog),
t AS (SELECT count(*) AS n FROM clicklog)
SELECT row_id, 'click' AS role, listing_id, clicked FROM o WHERE clicked = 1
UNION ALL
SELECT o.row_id, 'before' AS role, o.listing_id, o.clicked FROM o JOIN o c ON c.clicked = 1
  AND o.pos = (c.pos - 1 + (SELECT n FROM t)) % (SELECT n FROM t)
"""

_FEATURES_LIST = "[" + ", ".join(
    f"CASE WHEN {f} IS NULL OR {f}::VARCHAR = 'nan' THEN 0.0 ELSE {f} END" for f in FEATURES) + "]"

NORMALIZED_FEATURES_SQL = f"""
WITH v AS (SELECT row_id, listing_id, clicked AS label, {_FEATURES_LIST} AS f FROM clicklog),
n AS (SELECT *, sqrt(list_sum(list_transform(f, lambda x: x * x))) AS norm FROM v)
SELECT row_id, listing_id, label,
       CASE WHEN norm > 0 THEN list_transform(f, lambda x: x / norm) ELSE list_transform(f, lambda x: 0.0) END AS features
FROM n
"""

LINEAR_SCORES_SQL = """
SELECT row_id, listing_id,
  1.0 * coalesce(CASE WHEN n3::VARCHAR = 'nan' THEN 0 ELSE n3 END, 0)
  - 1.0 * coalesce(CASE WHEN n7::VARCHAR = 'nan' THEN 0 ELSE n7 END, 0)
  + 0.5 * coalesce(CASE WHEN n14::VARCHAR = 'nan' THEN 0 ELSE n14 END, 0) AS score
FROM clicklog
"""

PAIRWISE_DIFFERENCES_SQL = f"""
WITH v AS (SELECT row_id, listing_id, clicked, {_FEATURES_LIST} AS f,
                  row_number() OVER (PARTITION BY listing_id ORDER BY row_id) - 1 AS i,
                  count(*) OVER (PARTITION BY listing_id) AS n FROM clicklog),
p AS (SELECT a.listing_id, a.row_id AS row_a, b.row_id AS row_b, a.f AS fa, b.f AS fb,
             sign(a.clicked - b.clicked)::INTEGER AS s,
             a.i * a.n - a.i * (a.i + 1) // 2 + b.i - a.i - 1 AS k
      FROM v a JOIN v b ON a.listing_id = b.listing_id AND a.i < b.i AND a.clicked <> b.clicked)
SELECT listing_id, row_a, row_b,
       CASE WHEN s = (CASE WHEN k % 2 = 0 THEN 1 ELSE -1 END)
            THEN list_transform(list_zip(fa, fb), lambda t: t[1] - t[2])
            ELSE list_transform(list_zip(fa, fb), lambda t: t[2] - t[1]) END AS diff,
       CASE WHEN s = (CASE WHEN k % 2 = 0 THEN 1 ELSE -1 END) THEN s ELSE -s END AS sign
FROM p
"""
