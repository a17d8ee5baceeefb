"""LETOR file jobs: typed rows, document numbers and graded DCG/nDCG per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.adarank import adarank
from quarry.models.learners import score_linear
from quarry.operators.ranking import dcg, exp_gain, ideal_dcg, linear_gain, pairwise_differences, rank_within
from quarry.sources.letor import N_FEATURES, parse_letor, read_docnos
from quarry.sources.sinks import write_lines
from quarry.sources.tables import read_table
from quarry.workspace import cut_lineage, fresh_dir


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "letor_lines")


def letor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, qid, label, docno, features) of every LETOR data line."""
    rows = parse_letor(_lines(spark, data_dir))
    return rows.select("line_id", "qid", "label", "docno", "features")


def letor_docnos(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, docno) from each line's '#docid = ...' comment."""
    return read_docnos(_lines(spark, data_dir), letor=True).select("line_id", "docno")


def plain_docnos(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, docno) from each line's '# docno' comment."""
    return read_docnos(_lines(spark, data_dir), letor=False).select("line_id", "docno")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = parse_letor(_lines(spark, data_dir))
    return rows.select("qid", "line_id", "label", F.col("features").getItem(0).alias("score"))


def letor_dcg(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per query DCG@k ranking by feature 1, with exponential and linear gains."""
    return dcg(_scored(spark, data_dir), "qid", "score", "line_id",
               {"dcg_burges": exp_gain("label"), "dcg_trec": linear_gain("label")}, k)


def letor_ndcg(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per query nDCG@k ranking by feature 1, with exponential and linear gains."""
    rows = _scored(spark, data_dir)
    d = dcg(rows, "qid", "score", "line_id",
            {"dcg_burges": exp_gain("label"), "dcg_trec": linear_gain("label")}, k)
    ib = ideal_dcg(rows, "qid", exp_gain("label"), k, "idcg_burges")
    it = ideal_dcg(rows, "qid", linear_gain("label"), k, "idcg_trec")
    out = d.join(ib, "qid").join(it, "qid")
    return out.select(
        "qid",
        F.coalesce(F.try_divide("dcg_burges", "idcg_burges"), F.lit(0.0)).alias("ndcg_burges"),
        F.coalesce(F.try_divide("dcg_trec", "idcg_trec"), F.lit(0.0)).alias("ndcg_trec"))


def letor_pairwise_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """(qid, line_a, line_b, diff, sign) of each query's row pairs with different grades, to train a pairwise ranker."""
    pairs = pairwise_differences(cut_lineage(letor_rows(spark, data_dir)), "qid", "line_id", "label", "features")
    return pairs.withColumnsRenamed({"row_a": "line_a", "row_b": "line_b"})


def letor_adarank_run(spark: SparkSession, data_dir: str, run_id: str = "exp", path: str | None = None) -> DataFrame:
    """Fit AdaRank on the file and write its ranking of every query as a TREC run file at ``path``.

    Returns (qid, rank, docno, score, line).  Rows without a document number are
    trained on but not ranked.
    """
    rows = cut_lineage(letor_rows(spark, data_dir))
    model = adarank(rows, "qid", "line_id", "label", "features", N_FEATURES)
    scored = score_linear(rows.where("docno is not null"), "features", model.coef)
    ranked = rank_within(scored, "qid", "score", "line_id").select("qid", "rank", "docno", "score")
    run = cut_lineage(ranked.withColumn("line", F.concat_ws(" ", "qid", F.lit("Q0"), "docno", "rank", "score", F.lit(run_id)))
                      .repartitionByRange("qid", "rank").sortWithinPartitions("qid", "rank"))
    write_lines(run, "line", path or fresh_dir(spark, "letor_run"))
    return run


# ----------------------------------------- the same results as SQL (DuckDB), for tests

LETOR_DOCNOS_SQL = r"""
SELECT line_id, regexp_extract(value, '#\s*docid\s*=\s*(\S+)', 1) AS docno FROM letor_lines
WHERE NOT starts_with(value, '#') AND regexp_extract(value, '#\s*docid\s*=\s*(\S+)', 1) <> ''
"""

PLAIN_DOCNOS_SQL = r"""
SELECT line_id, regexp_extract(value, '#\s*(\S+)', 1) AS docno FROM letor_lines
WHERE NOT starts_with(value, '#') AND regexp_extract(value, '#\s*(\S+)', 1) <> ''
"""

_PARSED = r"""
WITH b AS (SELECT line_id, value, split_part(value, '#', 1) AS body FROM letor_lines
           WHERE NOT starts_with(value, '#')),
d AS (SELECT line_id, value, string_split(trim(regexp_replace(body, '\s+', ' ', 'g')), ' ') AS t FROM b
      WHERE regexp_matches(body, '^\s*[+-]?[0-9]+\s+qid:[0-9]+(\s+[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)*\s*$')),
p AS (SELECT line_id, value, t[1]::INTEGER AS label, t[2][5:]::BIGINT AS qid,
             list_transform(t[3:], lambda x: {'k': split_part(x, ':', 1)::INTEGER, 'v': split_part(x, ':', 2)::DOUBLE}) AS pairs
      FROM d),
r AS (SELECT line_id, qid, label,
             nullif(regexp_extract(value, '#docid\s*=\s*(\S+)', 1), '') AS docno,
             list_transform(range(1, 47), lambda i: coalesce(list_filter(pairs, lambda q: q.k = i)[1].v, 0.0)) AS features
      FROM p WHERE len(list_filter(pairs, lambda q: q.k < 1 OR q.k > 46)) = 0)
"""

LETOR_ROWS_SQL = _PARSED + "SELECT line_id, qid, label, docno, features FROM r"

_RANKED = _PARSED + """,
s AS (SELECT qid, greatest(label, 0) AS g, row_number() OVER (PARTITION BY qid ORDER BY features[1] DESC, line_id) AS rk,
             row_number() OVER (PARTITION BY qid ORDER BY greatest(label, 0) DESC) AS irk FROM r),
a AS (SELECT qid,
        sum(CASE WHEN rk <= 10 THEN (pow(2, g) - 1) / log2(rk + 1) ELSE 0 END) AS dcg_burges,
        sum(CASE WHEN rk <= 10 THEN g / log2(rk + 1) ELSE 0 END) AS dcg_trec,
        sum(CASE WHEN irk <= 10 THEN (pow(2, g) - 1) / log2(irk + 1) ELSE 0 END) AS idcg_burges,
        sum(CASE WHEN irk <= 10 THEN g / log2(irk + 1) ELSE 0 END) AS idcg_trec
      FROM s GROUP BY qid)
"""

LETOR_DCG_SQL = _RANKED + "SELECT qid, dcg_burges, dcg_trec FROM a"

LETOR_NDCG_SQL = _RANKED + """
SELECT qid, CASE WHEN idcg_burges = 0 THEN 0.0 ELSE dcg_burges / idcg_burges END AS ndcg_burges,
       CASE WHEN idcg_trec = 0 THEN 0.0 ELSE dcg_trec / idcg_trec END AS ndcg_trec FROM a
"""

LETOR_PAIRWISE_DIFFERENCES_SQL = _PARSED + """,
placed AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY line_id) - 1 AS i, count(*) OVER (PARTITION BY qid) AS n FROM r),
pairs AS (SELECT a.qid, a.line_id AS line_a, b.line_id AS line_b, a.features AS fa, b.features AS fb,
             sign(a.label - b.label)::INTEGER * (CASE WHEN (a.i * a.n - a.i * (a.i + 1) // 2 + b.i - a.i - 1) % 2 = 0
                                                 THEN 1 ELSE -1 END) AS same,
             sign(a.label - b.label)::INTEGER AS s
      FROM placed a JOIN placed b ON a.qid = b.qid AND a.i < b.i AND a.label <> b.label)
SELECT qid, line_a, line_b, list_transform(list_zip(fa, fb), lambda t: same * (t[1] - t[2])) AS diff, (same * s)::INTEGER AS sign
FROM pairs
"""
