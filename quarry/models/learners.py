"""Pointwise, pairwise and embedding rankers trained with Spark MLlib."""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import dot
from quarry.operators.ranking import pairwise_differences
from quarry.workspace import cut_lineage, keep

# Training rows per partition: iterative optimizers pay a task per partition per
# iteration, so small training sets are packed into few partitions.
ROWS_PER_PARTITION = 200_000


def packed(df: DataFrame) -> DataFrame:
    """``df`` cached in as many partitions as its size needs."""
    return keep(df.repartition(max(1, -(-df.count() // ROWS_PER_PARTITION))))


def fit_pointwise(train: DataFrame, features: str, label: str, trees: int = 100, depth: int = 3,
                  step: float = 0.1, seed: int = 7):
    """Gradient-boosted regression trees (squared loss) of the label on the features."""
    data = packed(train.select(array_to_vector(features).alias("__x"),
                               F.col(label).cast("double").alias("__y")))
    gbt = GBTRegressor(featuresCol="__x", labelCol="__y", maxIter=trees, maxDepth=depth,
                       stepSize=step, lossType="squared", subsamplingRate=1.0,
                       featureSubsetStrategy="all", seed=seed)
    model = gbt.fit(data)
    data.unpersist()
    return model


def score_pointwise(model, rows: DataFrame, features: str, out: str = "score") -> DataFrame:
    """Add ``out``: the fitted tree ensemble's prediction for each row's features."""
    with_x = rows.withColumn("__x", array_to_vector(features))
    return model.setFeaturesCol("__x").setPredictionCol(out).transform(with_x).drop("__x")


def fit_pairwise(train: DataFrame, group: str, order: str, label: str, features: str,
                 tiebreak: str | None = None, reg: float = 0.01, iterations: int = 100) -> list[float]:
    """Linear hinge-loss ranker on within-group pair differences; returns its weights.

    Pairs come from ``pairwise_differences`` (only within a group); the model
    has no intercept and does not standardize, so its margin is w . x.
    """
    pairs = pairwise_differences(train, group, order, label, features, tiebreak)
    data = packed(pairs.select(array_to_vector("diff").alias("__x"),
                               ((F.col("sign") + 1) / 2).cast("double").alias("__y")))
    svc = LinearSVC(featuresCol="__x", labelCol="__y", regParam=reg, fitIntercept=False,
                    standardization=False, maxIter=iterations)
    coef = [float(c) for c in svc.fit(data).coefficients.toArray()]
    data.unpersist()
    return coef


def score_linear(rows: DataFrame, features: str, coef: list[float], out: str = "score") -> DataFrame:
    """Add ``out``: the margin coef . features of each row."""
    return rows.withColumn(out, dot(F.col(features), coef))


def fit_interaction(rows: DataFrame, query_code: str, doc_code: str, flag: str, target: str,
                    factors: int = 30, iterations: int = 10, reg: float = 0.05, seed: int = 7):
    """Additive effects and latent factors of queries and documents, all kept in distributed tables.

    The prediction is the mean of ``target`` plus an effect of the query, of
    the document and of the flag, each the average of what is left after the
    ones before it, plus the product of ``factors`` latent values of the query
    and of the document under that flag, fitted to the remainder by alternating
    least squares.  Codes are integers below 2^30.  Returns a function
    ``(DataFrame) -> DataFrame`` adding ``prediction``; queries and documents
    without training rows have no effect.
    """
    mean = rows.agg(F.avg(target)).first()[0] or 0.0
    effects: list[tuple[str, DataFrame]] = []

    def remainder(df: DataFrame, known: list[tuple[str, DataFrame]]) -> DataFrame:
        """``df`` with ``__base``, the mean and the effects known so far."""
        df = df.withColumn("__base", F.lit(float(mean)))
        for column, effect in known:
            df = df.join(effect, column, "left").withColumn(
                "__base", F.col("__base") + F.coalesce("__effect", F.lit(0.0))).drop("__effect")
        return df

    for column in (query_code, doc_code, flag):
        left = remainder(rows, effects).groupBy(column).agg(F.avg(F.col(target) - F.col("__base")).alias("__effect"))
        effects.append((column, cut_lineage(left)))

    def coded(df: DataFrame) -> DataFrame:
        return remainder(df, effects).withColumns({
            "__query": F.col(query_code).cast("int"), "__doc": (2 * F.col(doc_code) + F.col(flag)).cast("int")})

    als = ALS(rank=factors, maxIter=iterations, regParam=reg, userCol="__query", itemCol="__doc", ratingCol="__left",
              seed=seed).setPredictionCol("__product")
    model = als.fit(coded(rows).select("__query", "__doc", (F.col(target) - F.col("__base")).alias("__left")))

    def predict(df: DataFrame) -> DataFrame:
        found = model.transform(coded(df))
        return found.withColumn("prediction", F.col("__base") + F.nanvl("__product", F.lit(0.0))).drop(
            "__base", "__query", "__doc", "__product")
    return predict
