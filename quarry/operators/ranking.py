"""Ranking operators over (query, document, label, score) rows.

Queries are groups of rows sharing a key (``group``: one column or a list of
them), wherever those rows lie.  Full ranks
come from the distributed row index; top-k filters on ``row_number() <= k`` let
Spark insert a partial window-group limit before the shuffle, so each map task
sends at most k rows per query however large a query is.
"""

from __future__ import annotations

import copy

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.vectors import subtract
from quarry.operators.ordering import grouped_prefix_sum, rank_in_groups, with_row_index
from quarry.workspace import cut_lineage

# Rows of a group that one task pairs with the group's better rows.
PAIR_BLOCK = 100_000


def clean_score(col: str | Column) -> Column:
    """A score with NaN read as NULL, so that both sort after every number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def _keys(group: str | list[str]) -> list[str]:
    return [group] if isinstance(group, str) else list(group)


def _order(score: str, tiebreak: str) -> list[Column]:
    return [F.desc_nulls_last(clean_score(score)), F.asc(tiebreak)]


def rank_within(df: DataFrame, group: str | list[str], score: str, tiebreak: str, out: str = "rank") -> DataFrame:
    """Position from 1 by descending score within each group (NULL/NaN last, ties by ``tiebreak``)."""
    return rank_in_groups(df, group, _order(score, tiebreak), out)


def top_k(df: DataFrame, group: str | list[str], score: str, tiebreak: str, k: int | None,
          out: str = "rank") -> DataFrame:
    """The k best rows of each group with their rank; every row when k is None.

    With a k the filter on the windowed row_number lets Spark keep only k rows
    per group on each map task before the shuffle, so a hot group costs no
    more than any other.
    """
    if k is None:
        return rank_within(df, group, score, tiebreak, out)
    w = Window.partitionBy(*_keys(group)).orderBy(*_order(score, tiebreak))
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def exp_gain(label: str | Column) -> Column:
    """Burges gain 2^label - 1, with labels below 0 counted as 0."""
    lab = F.col(label) if isinstance(label, str) else label
    return F.pow(F.lit(2.0), F.greatest(lab.cast("double"), F.lit(0.0))) - 1.0


def linear_gain(label: str | Column) -> Column:
    """TREC gain: the label itself, with labels below 0 counted as 0."""
    lab = F.col(label) if isinstance(label, str) else label
    return F.greatest(lab.cast("double"), F.lit(0.0))


def _discounted(gain: Column, rank: Column) -> Column:
    return gain / F.log2(rank.cast("double") + 1.0)


def dcg(df: DataFrame, group: str | list[str], score: str, tiebreak: str, gains: dict[str, Column],
        k: int | None) -> DataFrame:
    """Per group, sum of gain / log2(rank + 1) over the top k rows by score.

    ``gains`` names one or more gain expressions; each gives one DCG column.
    """
    top = top_k(df, group, score, tiebreak, k, "__rank")
    return top.groupBy(*_keys(group)).agg(*[F.sum(_discounted(g, F.col("__rank"))).alias(name)
                                            for name, g in gains.items()])


def ideal_dcg(df: DataFrame, group: str | list[str], gain: Column, k: int | None, out: str,
              tiebreak: str | None = None) -> DataFrame:
    """Per group, the DCG of the rows sorted by gain, the best any ranking can reach.

    Without a cutoff, groups that have no gain at all give no row, and
    ``tiebreak`` lets rows of equal gain spread over tasks.
    """
    keys = _keys(group)
    rows = df.select(*keys, gain.alias("__g"), *([tiebreak] if tiebreak else []))
    if k is None:
        # Rows without a gain add nothing and come last.
        order = [F.desc("__g")] + ([F.asc(tiebreak)] if tiebreak else [])
        ranked = rank_in_groups(rows.where("__g > 0"), keys, order, "__rank")
    else:
        w = Window.partitionBy(*keys).orderBy(F.desc("__g"))
        ranked = rows.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k)
    return ranked.groupBy(*keys).agg(F.sum(_discounted(F.col("__g"), F.col("__rank"))).alias(out))


def ndcg(df: DataFrame, group: str | list[str], score: str, tiebreak: str, gain: Column, k: int | None,
         prefix: str = "") -> DataFrame:
    """(group, dcg, idcg, ndcg): ndcg = dcg / idcg, 0 when idcg is 0."""
    d = dcg(df, group, score, tiebreak, {f"{prefix}dcg": gain}, k)
    i = ideal_dcg(df, group, gain, k, f"{prefix}idcg", tiebreak if k is None else None)
    out = d.join(i, _keys(group), "left" if k is None else "inner").fillna(0.0, [f"{prefix}idcg"])
    return out.withColumn(f"{prefix}ndcg", F.coalesce(
        F.try_divide(F.col(f"{prefix}dcg"), F.col(f"{prefix}idcg")), F.lit(0.0)))


def mean_ndcg(per_group: DataFrame, group: str, column: str = "ndcg") -> DataFrame:
    """(listings, mean_ndcg): unweighted mean over groups, zero-gain groups counting 0."""
    return per_group.agg(F.count(F.lit(1)).alias("listings"), F.avg(column).alias("mean_ndcg"))


def pairwise_accuracy(df: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Share of (clicked, unclicked) pairs in a group where the clicked row scores higher.

    NULL and NaN scores are lowest and equal to each other; equal scores count
    as wrong.  Pairs are counted, not built: rows are first reduced to counts
    per (group, score), then a running total over each group's distinct
    scores gives, for every score, the unclicked rows strictly below it.
    """
    s = clean_score(score)
    counts = (df.select(group, F.col(label).alias("__l"), F.when(s.isNull(), 0).otherwise(1)
                        .alias("__has"), F.coalesce(s, F.lit(0.0)).alias("__s"))
                .groupBy(group, "__has", "__s")
                .agg(F.count_if(F.col("__l") == 1).alias("__pos"),
                     F.count_if(F.col("__l") != 1).alias("__neg")))
    counts = grouped_prefix_sum(counts, group, ["__has", "__s"], "__neg", "__neg_below")
    # Products of counts can pass 64 bits for a hot listing; sum them as decimals.
    big = "decimal(38,0)"
    per_group = counts.groupBy(group).agg(
        (F.sum("__pos").cast(big) * F.sum("__neg").cast(big)).alias("__pairs"),
        F.sum(F.col("__pos").cast(big) * F.col("__neg_below").cast(big)).alias("__correct"))
    totals = per_group.agg(F.coalesce(F.sum("__pairs"), F.lit(0)).cast("long").alias("pairs"),
                           F.coalesce(F.sum("__correct"), F.lit(0)).cast("long").alias("correct"))
    return totals.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"),
                                                      F.col("pairs").cast("double")))


def runs(df: DataFrame, key: str, order: str) -> DataFrame:
    """Maximal runs of consecutive rows (in ``order``) with an equal ``key``.

    (run_no, key, start, stop, length) with 0-based, half-open positions.
    Positions come from the distributed row index; run starts are found with
    an equi-join of each row to its predecessor, never with a global window.
    """
    pos = with_row_index(df.select(key, order), [order], out="__pos")
    prev = pos.select((F.col("__pos") + 1).alias("__pos"), F.col(key).alias("__prev"),
                      F.lit(True).alias("__has"))
    starts = (pos.join(prev, "__pos", "left")
                 .where(F.col("__has").isNull() | ~F.col("__prev").eqNullSafe(F.col(key)))
                 .select(key, F.col("__pos").alias("start")))
    numbered = with_row_index(starts, ["start"], out="run_no", start=1)
    total = df.count()
    nxt = numbered.select((F.col("run_no") - 1).alias("run_no"), F.col("start").alias("stop"))
    out = (numbered.join(nxt, "run_no", "left")
                   .withColumn("stop", F.coalesce(F.col("stop"), F.lit(total).cast("long"))))
    return out.select("run_no", key, "start", "stop", (F.col("stop") - F.col("start")).alias("length"))


def balanced_sample(df: DataFrame, group: str, order: str, label: str,
                    scope: str = "query") -> DataFrame:
    """Every labelled (label = 1) row, role 'click', plus the row just before it, role 'before'.

    ``scope='query'`` takes the previous row of the same group; ``'global'``
    takes the previous row of the whole table in ``order``, the first row's
    predecessor being the last row.  Duplicates stay.
    """
    if scope == "query":
        idx = with_row_index(df, [group, order], out="__g")
        want = idx.where(F.col(label) == 1).select((F.col("__g") - 1).alias("__g"),
                                                     F.col(group).alias("__want"))
        before = idx.join(want, "__g").where(F.col(group) == F.col("__want"))
    elif scope == "global":
        idx = with_row_index(df, [order], out="__g")
        total = df.count()
        want = idx.where(F.col(label) == 1).select(
            F.pmod(F.col("__g") - 1, F.lit(total)).alias("__g"))
        before = idx.join(want, "__g")
    else:
        raise ValueError("scope must be 'query' or 'global'")
    clicks = idx.where(F.col(label) == 1)
    cols = df.columns
    return (clicks.select(*cols, F.lit("click").alias("role"))
                  .unionByName(before.select(*cols, F.lit("before").alias("role"))))


def pairwise_differences(df: DataFrame, group: str, order: str, label: str, features: str,
                         tiebreak: str | None = None, block: int = PAIR_BLOCK) -> DataFrame:
    """Feature differences of row pairs with different labels in each group, however many grades there are.

    Within a group rows take 0-based positions i by ``order`` (then
    ``tiebreak``); n is the group's size.  For i < j with differing labels the
    pair gives diff = x_i - x_j and sign = sign(label_i - label_j); both are
    negated when sign differs from (-1)^k, k = i*n - i*(i+1)/2 + j - i - 1 being
    the pair's index among all the group's pairs.  Only pairs that are emitted
    are built: rows are equi-joined to the rows of each lower grade in their group.
    Feature vectors, by far the widest column, stay out of the ranking and come
    back by row number once each row knows whom it will meet.
    """
    sort = [F.asc(order)] + ([F.asc(tiebreak)] if tiebreak else [])
    numbered = cut_lineage(df.where(F.col(group).isNotNull())
                           .select(*dict.fromkeys([group, order, *([tiebreak] if tiebreak else []), label, features]),
                                   F.monotonically_increasing_id().alias("__row")))
    vectors = numbered.select("__row", features)
    rows = (rank_in_groups(numbered.drop(features), group, sort, "__i", size="__n")
            .withColumn("__i", F.col("__i") - 1)
            .select(group, order, label, "__row", "__i", "__n"))
    # The grades of a group, few whatever its size, tell each row which lower grades to meet.
    grades = rows.select(F.col(group).alias("__g"), F.col(label).alias("__lower")).distinct()
    # Rows of the lower grade fall into blocks by position, and the better rows (mostly the
    # fewer) are copied into every block, so many tasks build a hot group's pairs.
    last_block = F.floor((F.col("__n") - 1) / block)
    better = (rows.join(grades, (F.col(group) == F.col("__g")) & (F.col(label) > F.col("__lower")))
              .withColumn("__block", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
              .join(vectors, "__row").alias("a"))
    worse = rows.withColumn("__block", F.floor(F.col("__i") / block)).join(vectors, "__row").alias("b")
    pairs = better.join(worse, (F.col(f"a.{group}") == F.col(f"b.{group}")) & (F.col("a.__lower") == F.col(f"b.{label}"))
                        & (F.col("a.__block") == F.col("b.__block")))
    first_is_a = F.col("a.__i") < F.col("b.__i")
    # 64-bit integer arithmetic: positions come from 32-bit row numbers, and the
    # parity of k must be exact however large the group is.
    i = F.least(F.col("a.__i"), F.col("b.__i")).cast("long")
    j = F.greatest(F.col("a.__i"), F.col("b.__i")).cast("long")
    n = F.col("a.__n").cast("long")
    k = i * n - F.shiftright(i * (i + 1), 1) + j - i - 1
    x_i = F.when(first_is_a, F.col(f"a.{features}")).otherwise(F.col(f"b.{features}"))
    x_j = F.when(first_is_a, F.col(f"b.{features}")).otherwise(F.col(f"a.{features}"))
    raw_sign = F.when(first_is_a, F.lit(1)).otherwise(F.lit(-1))
    want = F.when(F.pmod(k, F.lit(2)) == 0, F.lit(1)).otherwise(F.lit(-1))
    flip = raw_sign != want
    diff = subtract(x_i, x_j)
    return pairs.select(
        F.col(f"a.{group}").alias(group),
        F.when(first_is_a, F.col(f"a.{order}")).otherwise(F.col(f"b.{order}")).alias("row_a"),
        F.when(first_is_a, F.col(f"b.{order}")).otherwise(F.col(f"a.{order}")).alias("row_b"),
        F.when(flip, F.transform(diff, lambda x: -x)).otherwise(diff).alias("diff"),
        F.when(flip, -raw_sign).otherwise(raw_sign).cast("int").alias("sign"),
    )


class Scorer:
    """A metric with its options bound: maps scored rows to (group columns, value).

    Any function with the signature of ``__call__`` can take its place in a
    trainer.
    """

    def __init__(self, metric: str, k: int | None = None, gain: str = "burges"):
        if metric not in ("dcg", "ndcg"):
            raise ValueError("metric must be 'dcg' or 'ndcg'")
        self.metric, self.k, self.gain = metric, k, {"burges": exp_gain, "trec": linear_gain}[gain]
        self.ideal: tuple[list[str], DataFrame] | None = None

    def prepared(self, df: DataFrame, group: str | list[str], tiebreak: str, label: str) -> Scorer:
        """The same metric for many scorings of ``df``: what depends on the labels alone is computed once.

        It may then also be asked for groups finer than ``group``, such as one
        ranking per feature and query.
        """
        known = copy.copy(self)
        if self.metric == "ndcg":
            best = ideal_dcg(df, group, self.gain(label), self.k, "__ideal", tiebreak if self.k is None else None)
            known.ideal = _keys(group), cut_lineage(best)
        return known

    def __call__(self, df: DataFrame, group: str | list[str], score: str, tiebreak: str, label: str) -> DataFrame:
        found = dcg(df, group, score, tiebreak, {"value": self.gain(label)}, self.k)
        if self.metric == "dcg":
            return found
        on, ideal = (self.ideal or self.prepared(df, group, tiebreak, label).ideal)
        value = F.coalesce(F.try_divide("value", "__ideal"), F.lit(0.0))
        return found.join(ideal, on, "left").select(*_keys(group), value.alias("value"))


def scorer(metric: str, **options) -> Scorer:
    """``metric`` ('dcg' or 'ndcg') with options ``k`` (cutoff, None for all rows) and ``gain``
    ('burges' for 2^label - 1, 'trec' for the label)."""
    return Scorer(metric, **options)
