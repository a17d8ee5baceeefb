"""Column profiles of a table: missing values, frequencies, histograms,
correlations and quantiles.

Each profile is one pass of global or grouped aggregation, so every map task
reduces its rows to a single partial result before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ordering import grouped_prefix_sum
from quarry.workspace import cut_lineage


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def present(df: DataFrame, c: str) -> Column:
    """The column's value with NaN read as NULL (only floating columns have NaN)."""
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return F.nanvl(F.col(c), F.lit(None).cast("double"))
    return F.col(c).cast("double")


def _long_form(wide: DataFrame, names: list[str], value_cols: dict[str, list[str]],
               key: str) -> DataFrame:
    """Turn one wide row into one row per name (a driver-free unpivot)."""
    entries = F.array(*[
        F.struct(F.lit(n).alias(key), *[F.col(cols[i]).alias(v) for v, cols in value_cols.items()])
        for i, n in enumerate(names)])
    return wide.select(F.inline(entries))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, nulls): rows where each column is NULL, or NaN for floating columns."""
    columns = columns or df.columns
    wide = df.agg(*[F.count_if(_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(columns)])
    return _long_form(wide, columns, {"nulls": [f"__m{i}" for i in range(len(columns))]},
                      "column_name")


def value_counts(df: DataFrame, column: str, out: str = "n") -> DataFrame:
    """Frequency of each value (NULL is its own value), largest first, ties by value."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias(out))
              .orderBy(F.desc(out), F.asc_nulls_first(column)))


def histogram(df: DataFrame, column: str, bins: int = 100) -> DataFrame:
    """Equal-width histogram with densities, one row per bin (empty bins included).

    The range runs from the minimum to the maximum (widened by 0.5 each way when
    they are equal); the last bin also holds the maximum.  density is
    n / (N * width), so densities times width sum to 1.  Only the three range
    figures reach the driver; counting is a grouped aggregation over the rows.
    """
    v = F.col(column).cast("double")
    stats = df.where(v.isNotNull()).agg(F.min(v), F.max(v), F.count(F.lit(1))).first()
    lo, hi, total = stats[0], stats[1], stats[2]
    spark = df.sparkSession
    if total == 0:
        return spark.range(1, bins + 1).select(
            F.col("id").cast("int").alias("bin"), F.lit(None).cast("double").alias("lo"),
            F.lit(None).cast("double").alias("hi"), F.lit(0).cast("long").alias("n"),
            F.lit(None).cast("double").alias("density"))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(counts, "bin", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return out.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        "n",
        (F.col("n") / F.lit(total * width)).alias("density"),
    )


def _gram_partials(n_cols: int):
    """Per-task sums for pairwise-complete correlation, as one row per column pair."""
    import numpy as np
    import pandas as pd

    def run(batches):
        cnt = np.zeros((n_cols, n_cols))
        s = np.zeros((n_cols, n_cols))
        ss = np.zeros((n_cols, n_cols))
        p = np.zeros((n_cols, n_cols))
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            z = np.where(m, x, 0.0)
            mf = m.astype("float64")
            cnt += mf.T @ mf          # rows where both a and b are present
            s += z.T @ mf             # sum of a over rows where b is present
            ss += (z * z).T @ mf      # sum of a^2 over rows where b is present
            p += z.T @ z              # sum of a*b (zero unless both present)
        # The sums are symmetric in (a, b), so only a <= b is sent.
        a, b = np.triu_indices(n_cols)
        yield pd.DataFrame({
            "a": a.astype("int32"), "b": b.astype("int32"),
            "n": cnt[a, b], "sa": s[a, b], "sb": s[b, a],
            "saa": ss[a, b], "sbb": ss[b, a], "sab": p[a, b]})
    return run


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are present.

    (col_a, col_b, n, corr): n counts rows where neither value is NULL or NaN;
    corr is NULL when n < 2 or either column is constant over those rows.

    Each task folds its rows into four small k x k matrices of co-present
    counts, sums, sums of squares and cross products (NumPy on Arrow batches),
    and only the upper triangle of those partial results (k(k+1)/2 rows per
    task) is shuffled and summed; the lower triangle is its mirror.  Values are
    first centred on their column means (one cheap aggregate) so the sums of
    squares do not lose precision.
    """
    k = len(columns)
    vals = df.select(*[present(df, c).alias(f"v{i}") for i, c in enumerate(columns)])
    means = vals.agg(*[F.avg(f"v{i}") for i in range(k)]).first()
    centred = vals.select(*[(F.col(f"v{i}") - F.lit(means[i] or 0.0)).alias(f"v{i}")
                            for i in range(k)])
    schema = "a int, b int, n double, sa double, sb double, saa double, sbb double, sab double"
    sums = (centred.mapInPandas(_gram_partials(k), schema)
                   .groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in
                                            ("n", "sa", "sb", "saa", "sbb", "sab")]))
    n = F.col("n")
    var_a = F.col("saa") - F.col("sa") * F.col("sa") / n
    var_b = F.col("sbb") - F.col("sb") * F.col("sb") / n
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    # A column that is constant over the pair's rows leaves only rounding noise.
    flat = (var_a <= F.lit(1e-9) * F.col("saa")) | (var_b <= F.lit(1e-9) * F.col("sbb"))
    corr = (F.when((n < 2) | flat, F.lit(None).cast("double"))
             .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(var_a * var_b)))))
    names = F.array(*[F.lit(c) for c in columns])
    upper = sums.select("a", "b", F.round(n).cast("long").alias("n"), corr.alias("corr"))
    both = upper.unionByName(upper.where(F.col("a") != F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"), "n", "corr"))
    return both.select(F.element_at(names, F.col("a") + 1).alias("col_a"),
                       F.element_at(names, F.col("b") + 1).alias("col_b"), "n", "corr")


def select_features(df: DataFrame, columns: list[str], alike: float = 0.98) -> list[tuple[str, str, str | None]]:
    """(feature, status, same_as) of every column, in the order given.

    A feature is 'constant' with fewer than two different values (NULL and NaN
    are none), else 'redundant' if its absolute correlation with a feature kept
    before it is at least ``alike``, and 'kept' otherwise.  ``same_as`` is the
    first such kept feature.  Only one row per column pair reaches the driver.
    """
    ends = df.agg(*[f(present(df, c)).alias(f"{name}_{c}") for c in columns for name, f in (("lo", F.min), ("hi", F.max))]).first()
    varied = [c for c in columns if ends[f"lo_{c}"] != ends[f"hi_{c}"]]
    pairs = {(r["col_a"], r["col_b"]) for r in
             correlation_matrix(df, varied).where(F.abs("corr") >= alike).collect()} if varied else set()
    kept: list[str] = []
    out = []
    for c in columns:
        same = next((k for k in kept if (k, c) in pairs), None)
        status = "constant" if c not in varied else "redundant" if same else "kept"
        if status == "kept":
            kept.append(c)
        out.append((c, status, same if status == "redundant" else None))
    return out


def approx_quantiles(df: DataFrame, columns: list[str], levels=(0.1, 0.5, 0.9),
                     accuracy: int = 1_000) -> DataFrame:
    """(feature, n_values, p10, p50, p90) from mergeable quantile sketches.

    One pass with one sketch per column; relative rank error is about
    1 / accuracy, and every answer is a value that occurs in the column.
    NULL and NaN are left out; n_values counts the rest exactly.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = present(df, c)
        aggs += [F.count(v).alias(f"__c{i}"),
                 F.percentile_approx(v, list(levels), accuracy).alias(f"__q{i}")]
    wide = df.agg(*aggs)
    names = [f"p{int(round(p * 100))}" for p in levels]
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"__c{i}").alias("n_values"),
                 *[F.col(f"__q{i}").getItem(k).alias(nm) for k, nm in enumerate(names)])
        for i, c in enumerate(columns)])
    return wide.select(F.inline(entries))


def drift(before: DataFrame, after: DataFrame, numbers: list[str], codes: list[str]) -> DataFrame:
    """(feature, missing_before, missing_after, distance): how far two tables' columns are apart.

    ``distance`` is the largest difference of the cumulative shares for
    ``numbers`` (Kolmogorov-Smirnov) and half the sum of the differences of the
    shares for ``codes``, which have no order (total variation).  It is NULL if
    a table has no present value, as are the missing shares of an empty table.

    Equal values are counted before anything is sorted, and the running sums
    are range-partitioned, so a feature with as many values as rows is not held
    by one task.
    """
    columns = numbers + codes

    def counts(table: DataFrame, side: str) -> DataFrame:
        values = F.array(*(F.struct(F.lit(c).alias("feature"), present(table, c).alias("value")) for c in columns))
        other = "after" if side == "before" else "before"
        return (table.select(F.inline(values)).groupBy("feature", "value").agg(F.count("*").alias(side))
                .withColumn(other, F.lit(0).cast("long")))

    seen = cut_lineage(counts(before, "before").unionByName(counts(after, "after")).groupBy("feature", "value").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")))
    has_value = F.col("value").isNotNull()
    totals = seen.groupBy("feature").agg(*(f.alias(f"{name}_{side}") for side in ("before", "after") for name, f in (
        ("rows", F.sum(side)), ("present", F.coalesce(F.sum(F.when(has_value, F.col(side))), F.lit(0))))))
    apart = seen.where(has_value).join(totals, "feature").where("present_before > 0 and present_after > 0").select(
        "feature", "value", (F.col("before") / F.col("present_before") - F.col("after") / F.col("present_after")).alias("gap"))
    running = grouped_prefix_sum(apart.where(F.col("feature").isin(*numbers)), "feature", ["value"], "gap", "earlier")
    distances = running.groupBy("feature").agg(F.max(F.abs(F.col("earlier") + F.col("gap"))).alias("distance")).unionByName(
        apart.where(F.col("feature").isin(*codes)).groupBy("feature").agg((F.sum(F.abs("gap")) / 2).alias("distance")))
    names = before.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(totals, "feature", "left").join(distances, "feature", "left").select("feature", *(
        F.try_divide(F.col(f"rows_{side}") - F.col(f"present_{side}"), F.col(f"rows_{side}")).alias(f"missing_{side}")
        for side in ("before", "after")), F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance"))
