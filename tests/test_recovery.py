"""Interrupted writes, bad loads and malformed input."""

from __future__ import annotations

import datetime as dt
from quarry.plans.rates import ingest_load, upsert_current
from quarry.sources.letor import parse_letor
from quarry.sources.tables import TICKETS
from quarry.sources.volumes import read_volumes


def tickets(spark, numbers, issued="2013-08-01"):
    row = {f.name: None for f in TICKETS.fields} | {"issue_date": issued, "loaded_at": dt.datetime(2014, 1, 1)}
    return spark.createDataFrame([tuple((row | {"summons_number": n}).values()) for n in numbers], TICKETS)


def test_an_unfinished_version_loses_no_tickets(spark, tmp_path):
    table = str(tmp_path / "current")
    upsert_current(spark, table, tickets(spark, [1, 2])).count()
    newest = max(int(p.name[2:]) for p in (tmp_path / "current").iterdir() if p.name.startswith("v="))
    (tmp_path / "current" / f"v={newest + 1}" / "_temporary").mkdir(parents=True)
    merged = upsert_current(spark, table, tickets(spark, [3]))
    assert sorted(r.summons_number for r in merged.collect()) == [1, 2, 3]


def test_two_bad_loads_are_both_set_aside(spark, tmp_path):
    for numbers in ([1], [2], [2]):
        ingest_load(spark, tickets(spark, numbers, issued="no date"), str(tmp_path))
    found = spark.read.parquet(f"{tmp_path}/quarantine")
    assert sorted(r.summons_number for r in found.collect()) == [1, 2]


def test_only_single_valid_json_bodies_give_volumes(spark):
    good = '{"items": [{"id": "a", "volumeInfo": {"title": "t"}}]}'
    # Made-up bodies, deliberately broken but for the first.
    bodies = [good, good + " x", good + good, good + "," + good, good.replace('"', "'"), good[:-1], None, ""]
    rows = read_volumes(spark.createDataFrame(list(enumerate(bodies)), "response_id int, body string")).collect()
    assert [r.response_id for r in rows] == [0]


def test_oversized_numbers_give_no_row(spark):
    # Made-up lines.
    lines = ["1 qid:7 1:0.5 #docid = D", "1 qid:7 99999999999:1", "99999999999 qid:7 1:1", "1 qid:99999999999999999999 1:1"]
    rows = parse_letor(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert [(r.qid, r.label) for r in rows] == [(7, 1)]
