"""Click-log profiling jobs: missing values, label balance, listing histogram,
feature correlations, quantiles, listing counts and a profile that stores them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.profile import (approx_quantiles, correlation_matrix, drift, histogram, select_features,
                                      null_counts, value_counts)
from quarry.sources.tables import CATEGORIES, CLICKLOG, FEATURES, read_table
from quarry.workspace import fresh_dir

ALL_COLUMNS = [f.name for f in CLICKLOG.fields]
CORRELATED_COLUMNS = ["listing_id", "clicked"] + FEATURES + CATEGORIES


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clicklog")


def click_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column_name, nulls): NULL (or NaN) values in each of the click log's 55 columns."""
    return null_counts(_clicks(spark, data_dir), ALL_COLUMNS)


def click_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(clicked, n): frequency of each click label, largest first."""
    return value_counts(_clicks(spark, data_dir), "clicked")


def listing_id_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """(bin, lo, hi, n, density): equal-width histogram of listing ids over all rows."""
    return histogram(_clicks(spark, data_dir), "listing_id", bins)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(col_a, col_b, n, corr): Pearson correlation of every ordered pair of profiled columns."""
    return correlation_matrix(_clicks(spark, data_dir), CORRELATED_COLUMNS)


def feature_selection(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """(feature, status, same_as): which numeric features to train on.

    Constant features and those practically the same as an earlier one are
    dropped; the log without them is written to ``target``.
    """
    clicks = _clicks(spark, data_dir)
    chosen = select_features(clicks, FEATURES)
    dropped = [feature for feature, status, _ in chosen if status != "kept"]
    clicks.drop(*dropped).write.mode("errorifexists").parquet(target or fresh_dir(spark, "selected_features"))
    return spark.createDataFrame(chosen, "feature string, status string, same_as string")


def clicklog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, missing_before, missing_after, distance): whether later impressions still look like the
    click log that rankers were trained on."""
    return drift(_clicks(spark, data_dir), read_table(spark, data_dir, "clicklog_heldout"), FEATURES, CATEGORIES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, n_values, p10, p50, p90) of every numeric feature, from one pass of quantile
    sketches."""
    return approx_quantiles(_clicks(spark, data_dir), FEATURES)


def listing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct listings."""
    return _clicks(spark, data_dir).agg(F.count_distinct("listing_id").alias("listings"))


def approx_listing_count(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Distinct listings estimated with a HyperLogLog++ sketch (relative std. error ``rsd``).

    The sketch is merged across tasks, so no task ever holds the distinct set.
    """
    est = F.approx_count_distinct("listing_id", rsd).cast("double")
    return _clicks(spark, data_dir).agg(est.alias("listings"))


def click_position_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_rank, impressions, clicks, ctr): click-through rate by logged position.

    Shows the position bias that the logged order carries into training data.
    One grouped aggregation; positions are few, so the result is tiny.
    """
    clicks = _clicks(spark, data_dir)
    per = clicks.groupBy("doc_rank").agg(F.count(F.lit(1)).alias("impressions"),
                                         F.count_if(F.col("clicked") == 1).alias("clicks"))
    return per.withColumn("ctr", F.col("clicks") / F.col("impressions")).orderBy("doc_rank")


def click_log_profile(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the four profile tables under ``target`` and return a one-row summary."""
    target = target or fresh_dir(spark, "click_log_profile")
    clicks = _clicks(spark, data_dir)
    null_counts(clicks, ALL_COLUMNS).write.parquet(f"{target}/null_counts")
    value_counts(clicks, "clicked").coalesce(1).write.parquet(f"{target}/value_counts")
    histogram(clicks, "listing_id", 100).write.parquet(f"{target}/listing_histogram")
    correlation_matrix(clicks, CORRELATED_COLUMNS).write.parquet(f"{target}/correlations")
    return clicks.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(ALL_COLUMNS)).alias("n_columns"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_if(F.col("clicked") == 1).alias("clicks"),
    ).withColumn("click_rate", F.try_divide(F.col("clicks").cast("double"), F.col("n_rows")))


# ----------------------------------------- the same results as SQL (DuckDB), for tests

def _is_double(c: str) -> bool:
    return c in FEATURES


CLICK_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL"
    + (f" OR {c}::VARCHAR = 'nan'" if _is_double(c) else "") + ") AS nulls FROM clicklog"
    for c in ALL_COLUMNS)

CLICK_POSITION_CTR_SQL = """
SELECT doc_rank, count(*) AS impressions, count_if(clicked = 1) AS clicks,
       count_if(clicked = 1) / count(*) AS ctr FROM clicklog GROUP BY doc_rank
"""

CLICK_VALUE_COUNTS_SQL = "SELECT clicked, count(*) AS n FROM clicklog GROUP BY clicked"

LISTING_ID_HISTOGRAM_SQL = """
WITH s AS (SELECT min(listing_id)::DOUBLE AS mn, max(listing_id)::DOUBLE AS mx, count(*) AS total FROM clicklog),
r AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi, total FROM s),
w AS (SELECT lo, (hi - lo) / 100 AS width, total FROM r),
c AS (SELECT least(floor((listing_id::DOUBLE - w.lo) / w.width)::INTEGER + 1, 100) AS bin, count(*) AS n
      FROM clicklog, w GROUP BY 1),
b AS (SELECT range::INTEGER AS bin FROM range(1, 101))
SELECT b.bin, w.lo + (b.bin - 1) * w.width AS lo, w.lo + b.bin * w.width AS hi, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / (w.total * w.width) AS density
FROM b CROSS JOIN w LEFT JOIN c ON b.bin = c.bin
"""

_LONG = "SELECT row_id, col, v FROM (UNPIVOT (SELECT row_id, " + ", ".join(
    f"{c}::DOUBLE AS {c}" for c in CORRELATED_COLUMNS) + " FROM clicklog) ON " + ", ".join(
    CORRELATED_COLUMNS) + " INTO NAME col VALUE v) WHERE v::VARCHAR <> 'nan'"

FEATURE_CORRELATIONS_SQL = f"""
WITH l AS ({_LONG}),
names AS (SELECT unnest([{", ".join(f"'{c}'" for c in CORRELATED_COLUMNS)}]) AS col),
p AS (SELECT a.col AS col_a, b.col AS col_b, count(*) AS n, regr_sxx(b.v, a.v) AS sx,
             regr_syy(b.v, a.v) AS sy, regr_sxy(b.v, a.v) AS sxy
      FROM l a JOIN l b ON a.row_id = b.row_id GROUP BY 1, 2)
SELECT x.col AS col_a, y.col AS col_b, coalesce(p.n, 0) AS n,
       CASE WHEN coalesce(p.n, 0) < 2 OR p.sx <= 0 OR p.sy <= 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, p.sxy / sqrt(p.sx * p.sy))) END AS corr
FROM names x CROSS JOIN names y LEFT JOIN p ON p.col_a = x.col AND p.col_b = y.col
"""

_VALUES = " UNION ALL ".join(
    f"SELECT '{side}' AS side, feature, CASE WHEN v::VARCHAR <> 'nan' THEN v END AS v FROM (SELECT "
    + ", ".join(f"{c}::DOUBLE AS {c}" for c in FEATURES + CATEGORIES)
    + f" FROM {table}) UNPIVOT INCLUDE NULLS (v FOR feature IN ({', '.join(FEATURES + CATEGORIES)}))"
    for side, table in (("before", "clicklog"), ("after", "clicklog_heldout")))

CLICKLOG_DRIFT_SQL = f"""
WITH l AS ({_VALUES}),
t AS (SELECT feature, count_if(side = 'before') AS rb, count_if(side = 'after') AS ra,
             count(v) FILTER (side = 'before') AS b, count(v) FILTER (side = 'after') AS a FROM l GROUP BY feature),
c AS (SELECT feature, v, count_if(side = 'before') AS nb, count_if(side = 'after') AS na FROM l WHERE v IS NOT NULL GROUP BY 1, 2),
s AS (SELECT feature, v, nb, na, sum(nb) OVER w AS cb, sum(na) OVER w AS ca FROM c WINDOW w AS (PARTITION BY feature ORDER BY v)),
d AS (SELECT feature, CASE WHEN feature LIKE 'n%' THEN max(abs(cb / b - ca / a)) ELSE sum(abs(nb / b - na / a)) / 2 END AS distance
      FROM s JOIN t USING (feature) WHERE b > 0 AND a > 0 GROUP BY feature)
SELECT feature, (rb - b) / rb AS missing_before, (ra - a) / ra AS missing_after, distance FROM t LEFT JOIN d USING (feature)
"""

LISTING_COUNT_SQL = "SELECT count(DISTINCT listing_id) AS listings FROM clicklog"

CLICK_LOG_PROFILE_SQL = f"""
SELECT count(*) AS n_rows, {len(ALL_COLUMNS)} AS n_columns, count(DISTINCT listing_id) AS listings,
       count_if(clicked = 1) AS clicks, count_if(clicked = 1) / count(*) AS click_rate FROM clicklog
"""
