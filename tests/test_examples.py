"""Small hand-built inputs with known answers, including awkward rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.books import entry_book_rows, volume_book_rows
from quarry.functions.text import contains_like, lenient_int, year_month
from quarry.functions.vectors import l2_normalize
from quarry.operators import graphs, ranking
from quarry.operators.graphs import cycle_cover, find_cycles
from quarry.operators.ordering import dense_codes, with_row_index
from quarry.operators.profile import correlation_matrix, histogram
from quarry.operators.ranking import (balanced_sample, exp_gain, linear_gain, ndcg,
                                      pairwise_accuracy, pairwise_differences, runs)
from quarry.plans.catalog import books_by_date_range, keyword_search, keyword_search_bag
from quarry.plans.rates import format_report, monthly_rate_report, order_report
from quarry.sources.letor import read_docnos
from quarry.sources.volumes import read_volumes


def test_rate_report_worked_example(spark):
    cities = spark.createDataFrame(
        [("NY", "New York", "600"), ("NY", "New York", "400"), ("NY", "New York", None),
         ("NJ", "New Jersey", "500"), ("PR", "Puerto Rico", None)],
        "state_id string, state_name string, population string")
    rows = ([("NY", "2013-08-01")] * 2 + [("NY", "2013-09-02")] * 4 + [("NY", "2013-11-05"),
            ("NY", "2013-12-07"), ("NJ", "2013-08-03"), ("PR", "2013-08-04"), ("99", "2013-08-09")])
    tickets = spark.createDataFrame(rows, "registration_state string, issue_date string")
    out = format_report(order_report(monthly_rate_report(tickets, cities))).collect()
    assert [tuple(r) for r in out] == [
        ("New York", "2013-08", "0.00200000", None),
        ("New York", "2013-09", "0.00400000", "50.00"),
        ("New York", "2013-11", "0.00100000", "75.00"),
        ("New York", "2013-12", "0.00100000", "0.00"),
        ("New Jersey", "2013-08", "0.00200000", None),
    ]


def test_lenient_population_and_month_text(spark):
    df = spark.createDataFrame([(" 12.7 ",), ("1,200",), ("pending",), ("",), (None,),
                                ("-0.5",), ("3000000000",), ("42",)], "p string")
    assert [r[0] for r in df.select(lenient_int(F.col("p"))).collect()] == [
        12, None, None, None, None, 0, None, 42]
    dates = spark.createDataFrame([("2013-08-10",), ("07/01/2013",), (None,), ("2014-01",)], "d string")
    assert [r[0] for r in dates.select(year_month(F.col("d"))).collect()] == [
        "2013-08", "07/01/2013", "", "2014-01"]


def _scored(spark):
    rows = [(1, 1, 3, 0.2), (1, 2, 0, 0.9), (1, 3, 1, 0.5), (2, 1, 0, 0.7), (2, 2, -1, 0.1),
            (3, 1, 0, 0.5), (3, 2, 1, 0.5)]
    return spark.createDataFrame(rows, "qid long, doc_id long, label int, score double")


@pytest.mark.parametrize("gain,dcgs,ndcgs", [
    (exp_gain, [4.130930, 0.0, 0.630930], [0.541340, 0.0, 0.630930]),
    (linear_gain, [2.130930, 0.0, 0.630930], [0.586883, 0.0, 0.630930]),
])
def test_dcg_and_ndcg_worked_example(spark, gain, dcgs, ndcgs):
    out = ndcg(_scored(spark), "qid", "score", "doc_id", gain("label"), None).orderBy("qid").collect()
    assert [round(r["dcg"], 6) for r in out] == dcgs
    assert [round(r["ndcg"], 6) for r in out] == ndcgs
    assert all(0.0 <= r["ndcg"] <= 1.0 for r in out)


def test_ideal_order_scores_one(spark):
    df = _scored(spark).withColumn("score", F.col("label").cast("double"))
    out = ndcg(df, "qid", "score", "doc_id", exp_gain("label"), 2).collect()
    assert {r["qid"]: r["ndcg"] for r in out}[1] == pytest.approx(1.0)


def test_runs_dense_codes_and_row_index(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([7, 7, 3, 3, 3, 7])], "row_id long, k long")
    out = runs(df, "k", "row_id").orderBy("run_no").collect()
    assert [(r["k"], r["start"], r["stop"], r["length"]) for r in out] == [
        (7, 0, 2, 2), (3, 2, 5, 3), (7, 5, 6, 1)]
    codes = dense_codes(spark.createDataFrame([(i, v) for i, v in enumerate([30, 10, 30, 20])],
                                              "row_id long, v long"), "v", "row_id", "code")
    assert [r["code"] for r in codes.orderBy("row_id").collect()] == [1, 2, 1, 3]
    many = spark.range(0, 5000).withColumn("key", (F.col("id") * 7919) % 5003)
    idx = with_row_index(many.repartition(13), ["key"], out="pos", partitions=7)
    got = sorted((r["key"], r["pos"]) for r in idx.collect())
    assert [p for _, p in got] == list(range(5000))


def test_balanced_sample_scopes(spark):
    df = spark.createDataFrame([(0, 1, 1), (1, 1, 0), (2, 1, 1), (3, 2, 1), (4, 2, 0)],
                               "row_id long, qid long, clicked int")
    q = balanced_sample(df, "qid", "row_id", "clicked").collect()
    assert sorted(r["row_id"] for r in q) == [0, 1, 2, 3]
    g = balanced_sample(df, "qid", "row_id", "clicked", scope="global").collect()
    assert sorted(r["row_id"] for r in g) == [0, 1, 2, 2, 3, 4]


def test_pair_differences_alternate_signs(spark):
    df = spark.createDataFrame([(0, 1, 1, [1.0, 0.0]), (1, 1, 0, [0.0, 1.0]), (2, 1, 1, [2.0, 2.0])],
                               "row_id long, qid long, label int, f array<double>")
    out = pairwise_differences(df, "qid", "row_id", "label", "f").orderBy("row_a", "row_b").collect()
    assert [(r["row_a"], r["row_b"], list(r["diff"]), r["sign"]) for r in out] == [
        (0, 1, [1.0, -1.0], 1), (1, 2, [2.0, 1.0], 1)]


def test_pairs_rank_rows_without_their_vectors(spark, monkeypatch):
    ranked = []
    rank = ranking.rank_in_groups
    monkeypatch.setattr(ranking, "rank_in_groups", lambda df, *a, **k: ranked.append(df.columns) or rank(df, *a, **k))
    rows = [(1, 1, 0, [1.0]), (1, 1, 0, [1.0]), (1, 2, 1, [3.0]), (1, 3, None, [5.0]), (None, 4, 1, [1.0]), (1, 5, 0, None)]
    df = spark.createDataFrame(rows, "qid long, row_id long, label int, f array<double>")
    out = pairwise_differences(df, "qid", "row_id", "label", "f").select("row_a", "row_b", "diff", "sign").collect()
    assert sorted(map(tuple, out), key=str) == [(1, 2, [-2.0], -1), (1, 2, [2.0], 1), (2, 5, None, 1)]
    assert len(ranked) == 1 and "f" not in ranked[0]


def test_pairwise_accuracy_ties_and_missing_scores(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(1, 1, 0.9), (1, 0, 0.5), (1, 0, 0.9), (2, 1, nan), (2, 0, None), (3, 1, 0.1), (3, 0, None)],
        "qid long, clicked int, s double")
    r = pairwise_accuracy(df, "qid", "s", "clicked").first()
    # qid 1: (0.9 > 0.5) right, (0.9 = 0.9) wrong; qid 2: missing = missing wrong; qid 3: right.
    assert (r["pairs"], r["correct"]) == (4, 2)


def test_normalize_rows(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "f array<double>")
    assert [list(r[0]) for r in df.select(l2_normalize(F.col("f"))).collect()] == [[0.6, 0.8], [0.0, 0.0]]


def test_histogram_and_correlation_examples(spark):
    h = histogram(spark.createDataFrame([(float(v),) for v in range(5)], "v double"), "v", 2)
    out = h.orderBy("bin").collect()
    assert [r["n"] for r in out] == [2, 3] and [r["density"] for r in out] == [0.2, 0.3]
    assert sum(r["density"] * (r["hi"] - r["lo"]) for r in out) == pytest.approx(1.0)
    pts = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (None, 9.0, 5.0),
                                 (7.0, None, 5.0)], "a double, b double, c double")
    corr = {(r["col_a"], r["col_b"]): (r["n"], r["corr"]) for r in
            correlation_matrix(pts, ["a", "b", "c"]).collect()}
    assert corr[("a", "b")][0] == 3 and corr[("a", "b")][1] == pytest.approx(0.5)
    assert corr[("b", "a")][1] == pytest.approx(0.5)
    assert corr[("a", "c")][1] is None and corr[("c", "c")][1] is None
    assert corr[("a", "a")][1] == pytest.approx(1.0)


def test_letor_docnos(spark):
    lines = spark.createDataFrame([(0, "# header"), (1, "1 qid:1 #docid = D1"), (2, "0 qid:1 # D2"),
                                   (3, "0 qid:2")], "line_id long, value string")
    assert [r["docno"] for r in read_docnos(lines, letor=True).collect()] == ["D1"]
    assert [r["docno"] for r in read_docnos(lines).orderBy("line_id").collect()] == ["docid", "D2"]


def test_volume_flattening(spark):
    # Invented service responses: one full item, one empty volumeInfo, and a truncated body.
    bodies = [(1, '{"items": [{"id": "a", "volumeInfo": {"authors": ["A", "B"], '
                  '"industryIdentifiers": [{"type": "ISBN_10", "identifier": "123"}], '
                  '"imageLinks": {"small": "u1", "large": "u2"}}}, {"id": "b", "volumeInfo": {}}]}'),
              (2, '{"items": [{"id": "c", "volumeInfo": {"title": "x"'), (3, None), (4, '{"kind": "x"}')]
    df = spark.createDataFrame(bodies, "response_id long, body string")
    out = volume_book_rows(read_volumes(df), ["response_id", "pos"]).orderBy("pos").collect()
    assert len(out) == 2
    assert (out[0]["authors"], out[0]["industry_identifiers"], out[0]["image_links"]) == (
        "A\n;B\n", "123(ISBN_10)\n", "u1\nu2")
    assert tuple(out[1])[2:] == ("", "", "", "", 0, "", "")


def test_entry_normalization(spark):
    df = spark.createDataFrame([(1, "T", "A;B", "1,X;2,Y;bad", " 12 ", "l1,l2", "en,pl"),
                                (2, None, None, None, "12x", None, None)],
                               "entry_id long, title string, authors string, industry_identifiers string,"
                               " page_count string, links string, languages string")
    df = df.withColumn("published_date", F.lit(None).cast("string"))
    out = entry_book_rows(df, ["entry_id"]).orderBy("entry_id").collect()
    assert (out[0]["authors"], out[0]["industry_identifiers"], out[0]["page_count"],
            out[0]["language"]) == ("A;\nB", "1(X)\n;\n2(Y)\n", 12, "en;\npl")
    assert tuple(out[1])[1:] == ("", "", "", "", None, "", "")


def test_keyword_rules(spark):
    books = spark.createDataFrame([(1, "Eden", "Len", "en"), (2, "Émile", "x", "fr"), (3, "50%_off", "y", "de")],
                                  "id long, title string, authors string, language string")
    assert [r["id"] for r in keyword_search(books, "EN").collect()] == [1]
    assert keyword_search_bag(books, "EN").count() == 3
    titles = books.select("id", "title")
    hits = lambda kw: sorted(r["id"] for r in titles.where(contains_like(F.col("title"), kw)).collect())
    assert hits("MILE") == [2] and hits("m_le") == [2] and hits("") == [1, 2, 3] and hits("émile") == []
    assert hits("0%o") == [3]


def test_dates_compare_as_text(spark):
    books = spark.createDataFrame([(1, "2005"), (2, "2005-06"), (3, "2005-12-31"), (4, "")],
                                  "id long, published_date string")
    out = books_by_date_range(books, "2005-01-01", "2005-12-31").collect()
    assert sorted(r["id"] for r in out) == [2, 3]


@pytest.mark.parametrize("targets,cycle,cover", [
    ([2, 3, 1], {1: 3, 2: 3, 3: 3}, 2), ([2, 3, 2, 2], {2: 2, 3: 2}, 1), ([2, 3, 4, 5, 5], {5: 1}, 1)])
def test_cycles_and_cover(spark, targets, cycle, cover):
    edges = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(targets)] + [(1, 1, targets[0])],
                                  "g long, src long, dst long")
    found = find_cycles(edges, "g", "src", "dst")
    assert {r["node"]: r["cycle_length"] for r in found.collect()} == cycle
    assert cycle_cover(found, "g").first()["cover"] == cover


def test_cover_shuffles_cycles_not_their_nodes(spark):
    cycles = spark.createDataFrame([(1, 1, 1, 3), (1, 2, 1, 3), (1, 3, 1, 3), (1, 7, 7, 1), (2, 4, 4, 1)],
                                   "g long, node long, cycle_id long, cycle_length long")
    cover = cycle_cover(cycles, "g")
    assert cover._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(tuple, cover.collect())) == [(1, 2, 3), (2, 1, 1)]


def test_long_chain_into_cycle(spark):
    n = 3000
    edges = spark.createDataFrame([(7, i, i + 1) for i in range(1, n)] + [(7, n, n - 2)],
                                  "g long, src long, dst long")
    out = find_cycles(edges, "g", "src", "dst").collect()
    assert sorted(r["node"] for r in out) == [n - 2, n - 1, n]
    assert {r["cycle_id"] for r in out} == {n - 2}


def test_long_chains_shrink_before_doubling(spark, monkeypatch):
    n, doubled = 2000, []
    double = graphs._double
    monkeypatch.setattr(graphs, "_double", lambda step, known: doubled.append(known.count()) or double(step, known))
    edges = spark.createDataFrame([(7, i, i % n + 1) for i in range(1, n + 1)], "g long, src long, dst long")
    out = find_cycles(edges, "g", "src", "dst").collect()
    assert sorted(r["node"] for r in out) == list(range(1, n + 1))
    assert {(r["cycle_id"], r["cycle_length"]) for r in out} == {(1, n)}
    assert sum(doubled) < 5 * n


def test_cycles_ignore_missing_ends_and_copies(spark):
    rows = [(1, 1, 2), (1, 2, 1), (1, 2, 1), (1, 3, None), (1, None, 3), (1, 4, 3), (1, 5, 9), (None, 6, 6),
            (2, 1, 1), (2, 2, 1)]
    out = find_cycles(spark.createDataFrame(rows, "g long, src long, dst long"), "g", "src", "dst").collect()
    assert sorted(map(tuple, out)) == [(1, 1, 1, 2), (1, 2, 1, 2), (2, 1, 1, 1)]


def test_maze_examples():
    from quarry.functions.grids import corner_to_corner
    assert corner_to_corner("..XX..XX.", 3, 3) is True
    assert corner_to_corner(".XX.", 2, 2) is False
    assert corner_to_corner("x..", 1, 3) is True
    assert corner_to_corner("...", 2, 2) is None
    assert corner_to_corner("X..", 1, 3) is False


def test_a_hot_group_ranks_like_a_window(spark):
    """One listing holds most rows and spans many partitions; rows without a listing are ranked too."""
    from pyspark.sql import Window

    from quarry.operators.ranking import rank_within
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 10 < 7, 1).when(F.col("id") % 10 < 9, F.col("id") % 50).alias("listing_id"),
        F.col("id").alias("row_id"), F.when(F.col("id") % 11 > 0, F.hash("id") % 100).alias("score"))
    window = Window.partitionBy("listing_id").orderBy(F.desc_nulls_last("score"), "row_id")
    expected = rows.withColumn("rank", F.row_number().over(window))
    got = rank_within(rows, "listing_id", "score", "row_id")
    assert got.schema["rank"].dataType == expected.schema["rank"].dataType
    assert got.count() == 20_000 and got.exceptAll(expected).count() == 0


def test_pairs_do_not_depend_on_the_block_size(spark, data_root):
    from quarry.sources.tables import read_table
    clicks = read_table(spark, f"{data_root}/odd", "clicklog").select("listing_id", "row_id", "n3")
    df = clicks.withColumn("clicked", (F.col("row_id") % 3 == 0).cast("int")).withColumn(
        "f", F.array(F.coalesce(F.col("n3"), F.lit(0.0))))
    small = pairwise_differences(df, "listing_id", "row_id", "clicked", "f", block=2)
    whole = pairwise_differences(df, "listing_id", "row_id", "clicked", "f")
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, whole.collect()))


def test_components_on_a_long_path(spark):
    from quarry.operators.graphs import connected_components
    n = 4000
    # Node ids shuffled along the path so the smallest id sits in the middle.
    order = [(i * 1237) % n for i in range(n)]
    edges = spark.createDataFrame([(1, order[i], order[i + 1]) for i in range(n - 1)]
                                  + [(2, 10, 11), (2, 12, 13)], "g long, a long, b long")
    comp = {(r["g"], r["node"]): r["component"] for r in connected_components(edges).collect()}
    assert all(comp[(1, v)] == 0 for v in range(n))
    assert comp[(2, 11)] == 10 and comp[(2, 13)] == 12


def test_scorer_binds_options(spark):
    from quarry.operators.ranking import scorer
    df = _scored(spark)
    trec = {r["qid"]: round(r["value"], 6) for r in
            scorer("ndcg", gain="trec")(df, "qid", "score", "doc_id", "label").collect()}
    assert trec == {1: 0.586883, 2: 0.0, 3: 0.630930}
    top1 = {r["qid"]: r["value"] for r in scorer("dcg", k=1)(df, "qid", "score", "doc_id", "label").collect()}
    assert top1[1] == 0.0 and top1[3] == 0.0


def test_semi_join_and_per_capita(spark):
    from quarry.operators.joins import keep_known_keys, per_capita
    counts = spark.createDataFrame([("NY", 4), ("XX", 1), (None, 2), ("ZZ", 3)], "k string, n long")
    pops = spark.createDataFrame([("NY", 400), ("ZZ", 0)], "k string, population long")
    assert sorted(r["k"] for r in keep_known_keys(counts, pops, "k").collect()) == ["NY", "ZZ"]
    rates = {r["k"]: r["rate"] for r in per_capita(counts, pops, "k").collect()}
    assert rates == {"NY": 0.01, "ZZ": None}


def test_current_tickets_upsert(spark, tmp_path):
    from quarry.plans.rates import upsert_current
    from quarry.sources.tables import TICKETS
    import datetime as dt

    def load(rows):
        full = [(s, "P1", "NY", "PAS", "2013-08-01", code, None, None, None, None, None, 2010, ts)
                for s, code, ts in rows]
        return spark.createDataFrame(full, TICKETS)
    d = lambda day: dt.datetime(2013, 9, day)
    table = str(tmp_path / "current")
    first = upsert_current(spark, table, load([(1, 10, d(1)), (1, 10, d(1)), (2, 20, d(1)), (2, None, d(1))]))
    assert sorted((r[0], r[5]) for r in first.collect()) == [(1, 10), (2, 20)]
    second = upsert_current(spark, table, load([(1, 11, d(5)), (3, 30, d(5))]))
    assert sorted((r[0], r[5]) for r in second.collect()) == [(1, 11), (2, 20), (3, 30)]
    again = upsert_current(spark, table, load([(1, 11, d(5)), (3, 30, d(5))]))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, second.collect()))


def test_ticket_ingest_rerun_writes_each_row_once(spark, data_root, tmp_path):
    from quarry.plans.rates import tickets_ingest
    target = str(tmp_path / "ingest")
    once = tickets_ingest(spark, f"{data_root}/sf0.001", target).count()
    twice = tickets_ingest(spark, f"{data_root}/sf0.001", target).count()
    assert once == twice
    quarantine = spark.read.parquet(f"{target}/quarantine")
    assert quarantine.where("reason IS NULL").count() == 0
    total = spark.read.parquet(f"{data_root}/sf0.001/tickets.parquet").count()
    assert quarantine.count() > 0 and once + quarantine.count() <= total


def test_pairwise_accuracy_counts_every_pair(spark):
    rows = [(g, i * 7 % 5 if i % 6 else None, int(i % 4 == 0)) for g in (1, 1, 1, 2, None) for i in range(40)]
    pairs = [(a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and a[2] == 1 and b[2] == 0]
    correct = sum(a is not None and (b is None or a > b) for a, b in pairs)
    got = pairwise_accuracy(spark.createDataFrame(rows, "g int, s int, l int"), "g", "s", "l").first()
    assert (got["pairs"], got["correct"]) == (len(pairs), correct)


def test_prefix_sums_across_partitions(spark):
    from quarry.operators.ordering import grouped_prefix_sum
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), F.col("id").alias("o"),
                                     (F.col("id") % 7).alias("v"))
    got = grouped_prefix_sum(df, "g", ["o"], "v", "p", partitions=9).collect()
    for r in got:
        assert r["p"] == sum(x % 7 for x in range(r["g"], r["o"], 3))


def test_lookup_keeps_the_last_value(spark):
    from quarry.operators.joins import build_lookup
    df = spark.createDataFrame([("NY", "New York", 1), ("NY", "New York City", 2), (None, "x", 3),
                                ("NJ", "Jersey", 5), ("NJ", "New Jersey", 4)], "k string, v string, o long")
    assert dict(map(tuple, build_lookup(df, "k", "v", "o").collect())) == {"NY": "New York City", "NJ": "Jersey"}
    assert dict(map(tuple, build_lookup(df, "k", "v").collect())) == {"NY": "New York City", "NJ": "New Jersey"}


def test_incremental_ingest_equals_one_load(spark, data_root, tmp_path):
    from quarry.plans.rates import ingest_load, read_ingested, split_valid_tickets
    from quarry.sources.tables import read_table
    tickets = read_table(spark, f"{data_root}/odd", "tickets")
    ordered = tickets.withColumn("__t", F.col("loaded_at").cast("timestamp").cast("double"))
    mid = ordered.approxQuantile("__t", [0.5], 0.0)[0]
    first, second = ordered.where(F.col("__t") <= mid).drop("__t"), ordered.where(F.col("__t") > mid).drop("__t")
    target = str(tmp_path / "typed")
    ingest_load(spark, first, target)
    ingest_load(spark, second, target)
    ingest_load(spark, second, target)  # a rerun of the same load changes nothing
    got = read_ingested(spark, target)
    expected, _ = split_valid_tickets(tickets)
    cols = expected.columns
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr)


def test_pair_index_parity_in_a_large_group(spark):
    # One listing of 50,001 rows (past the 32-bit range of i * (i + 1)), one click at the end.
    n = 50_001
    df = (spark.range(n).select(F.lit(1).alias("qid"), F.col("id").alias("row_id"),
                                (F.col("id") == n - 1).cast("int").alias("label"),
                                F.array(F.col("id").cast("double")).alias("f")))
    out = pairwise_differences(df, "qid", "row_id", "label", "f").where(F.col("row_a") >= n - 3).collect()
    for r in out:
        i, j = r["row_a"], r["row_b"]
        k = i * n - i * (i + 1) // 2 + j - i - 1
        raw = -1  # the clicked row is j, after i
        assert r["sign"] == (raw if raw == (1 if k % 2 == 0 else -1) else -raw)
