"""URL filtering: explicit rules, and boosted trees on lexical features for the rest."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["url_length", "host_length", "path_length", "depth", "labels", "digit_ratio", "hyphens", "entropy",
            "parameters", "query_length", "secure", "suffix_rate", "domain_rate"]


def host_of(url: Column) -> Column:
    """The lower-cased (A-Z) host between the first ``://`` and ``/``, ``?``, ``#`` or the end, or ""."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end, or ""."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that covers the host or a parent domain and starts the path, or NULL."""
    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit("/" + start))

    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))),
                      F.lit(None).cast("string"))


def lexical(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with a struct column ``lexical`` of the features that need no labels.

    NULL and malformed URLs have an empty host and zeros.
    """
    u, host, path = F.coalesce(url, F.lit("")), host_of(F.col(url)), path_of(F.col(url))
    query = F.regexp_extract(u, r"(?s)\?([^#]*)", 1)
    # Shannon entropy of the host's characters.
    share = [(F.length(host) - F.length(F.replace(host, F.lit(c), F.lit("")))) / F.greatest(F.length(host), F.lit(1))
             for c in "abcdefghijklmnopqrstuvwxyz0123456789-."]
    entropy = -reduce(lambda a, b: a + b, [F.when(p > 0, p * F.log2(p)).otherwise(0.0) for p in share])
    values = {
        "url_length": F.length(u), "host_length": F.length(host), "path_length": F.length(path),
        "depth": F.regexp_count(path, F.lit("/[^/]")), "labels": F.regexp_count(host, F.lit("[^.]+")),
        "digit_ratio": F.regexp_count(u, F.lit("[0-9]")) / F.greatest(F.length(u), F.lit(1)),
        "hyphens": F.regexp_count(host, F.lit("-")), "entropy": entropy,
        "parameters": F.regexp_count(query, F.lit("[^&]+")), "query_length": F.length(query),
        "secure": F.startswith(u, F.lit("https:")).cast("int"),
    }
    return urls.withColumn("lexical", F.struct(
        *(v.cast("double").alias(k) for k, v in values.items()),
        F.substring_index(host, ".", -1).alias("suffix"), F.substring_index(host, ".", -2).alias("domain")))


class UrlFilter:
    """A fitted filter: block rates by suffix and domain, and boosted trees over all features."""

    def __init__(self, suffixes: DataFrame, domains: DataFrame, overall: float, trees: GBTClassificationModel | None):
        self.suffixes, self.domains, self.overall, self.trees = suffixes, domains, overall, trees

    def features(self, urls: DataFrame, url: str) -> DataFrame:
        known = (lexical(urls, url)
                 .join(self.suffixes, F.col("lexical.suffix") == F.col("__suffix"), "left")
                 .join(self.domains, F.col("lexical.domain") == F.col("__domain"), "left"))
        rate = [F.coalesce("__suffix_rate", F.lit(self.overall)).alias("suffix_rate"),
                F.coalesce("__domain_rate", "__suffix_rate", F.lit(self.overall)).alias("domain_rate")]
        inputs = F.struct(*(F.col(f"lexical.{f}").alias(f) for f in FEATURES[:-2]), *rate)
        return known.select(*(F.col(f"`{c}`") for c in urls.columns), inputs.alias("__inputs"))

    def score(self, urls: DataFrame, url: str = "url", out: str = "block_probability") -> DataFrame:
        """``urls`` with the probability that each should be blocked."""
        rows = self.features(urls, url).select(F.struct(*(F.col(f"`{c}`") for c in urls.columns)).alias("row"),
                                               "__inputs.*")
        if self.trees is None:
            return rows.select("row.*", F.lit(self.overall).alias(out))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select("row", "features")
        return self.trees.transform(vectors).select("row.*", vector_to_array("probability")[1].alias(out))


def fit_url_filter(labelled: DataFrame, url: str = "url", blocked: str = "blocked", sample_rows: int = 20_000,
                   trees: int = 10, depth: int = 4, folds: int = 5, seed: int = 11) -> UrlFilter:
    """Fit boosted trees on labelled URLs (``blocked`` true or false; NULL labels are ignored).

    At most ``sample_rows`` rows are used: those with the smallest hashes.
    Block rates by suffix and domain are smoothed towards the overall rate.
    The trees learn from rates that other URLs gave: each of ``folds`` parts of
    the URLs gets the rates of the rest, so no label stands among its features.
    With labels of one kind only, every URL gets that kind's probability.
    """
    rows = (labelled.where(F.col(blocked).isNotNull())
            .select(F.col(url).alias("url"), F.col(blocked).cast("int").alias("label"))
            .orderBy(F.xxhash64("url", F.lit(seed)), "label").limit(sample_rows).cache())
    try:
        total, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
        overall = positive / total if total else 0.0

        seen = lexical(rows).withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(folds)))

        def rates(part: str) -> DataFrame:
            smoothed = (F.sum("label") + 5 * overall) / (F.count("*") + 5)
            table = seen.groupBy(F.col(f"lexical.{part}").alias(f"__{part}")).agg(smoothed.alias(f"__{part}_rate"))
            return table.sparkSession.createDataFrame(table.collect(), table.schema)  # at most sample_rows rows

        def others(part: str) -> Column:
            """The rate that the other folds' URLs give, NULL if they have none with this suffix or domain."""
            whole, own = Window.partitionBy(f"lexical.{part}"), Window.partitionBy(f"lexical.{part}", "fold")
            n = F.count("*").over(whole) - F.count("*").over(own)
            return F.when(n > 0, (F.sum("label").over(whole) - F.sum("label").over(own) + 5 * overall) / (n + 5))

        model = UrlFilter(rates("suffix"), rates("domain"), overall, None)
        if 0 < positive < total:
            inputs = seen.withColumns({"suffix_rate": F.coalesce(others("suffix"), F.lit(overall)), "domain_rate": F.coalesce(
                others("domain"), others("suffix"), F.lit(overall))}).select("label", "lexical.*", "suffix_rate", "domain_rate")
            vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(inputs)
            model.trees = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, seed=seed).fit(
                vectors.select("features", "label").coalesce(2).cache())
        return model
    finally:
        rows.unpersist()


def judge_urls(urls: DataFrame, rules: dict[str, str], url: str = "url", labelled: DataFrame | None = None,
               threshold: float = 0.5) -> DataFrame:
    """``urls`` with host, path, rule, verdict ("allow" or "block") and block_probability.

    ``rules`` maps ``host/path`` to a verdict; the longest fitting rule
    decides.  URLs without a rule get the verdict of boosted trees trained on
    ``labelled`` (url, blocked), by default the URLs that a rule covers.  NULL
    and malformed URLs have an empty host and path and go to the trees too.
    Columns of ``urls`` with one of the new names are replaced.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    kept = urls.drop(*({"host", "path", "rule", "verdict", "block_probability"} - {url}))
    ruled = kept.withColumns({"host": host, "path": path})
    ruled = ruled.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    given = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    if labelled is None:
        labelled = ruled.select(F.col(url).alias("url"), (given == "block").alias("blocked"))
    scored = fit_url_filter(labelled).score(ruled, url)
    guess = F.when(F.col("block_probability") >= threshold, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce(given, guess))
