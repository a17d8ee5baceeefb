"""Ticket CSV files with their own headers, and loads into the published table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import drops, rates
from quarry.sources.csv_lines import split_fields
from quarry.sources.published import manifest
from quarry.sources.tables import TICKET_DROP, TICKETS

DELIVERED = dt.datetime(2015, 8, 10)
HEADER = "Summons Number,Plate ID,Registration State,Issue Date,Violation Code,Street Name,Vehicle Year"


def drop(spark, *files):
    """The lines of made-up CSV files."""
    lines = [(file, line) for file, text in enumerate(files) for line in text]
    return spark.createDataFrame([(i, file, DELIVERED, line) for i, (file, line) in enumerate(lines)], TICKET_DROP)


def test_fields_follow_quotes_and_not_backslashes(spark):
    # Made-up lines.
    cases = {
        'a,b': ["a", "b"], '': [""], ',': ["", ""], ' a ,"",b"c': [" a ", "", 'b"c'], '"a,b",c': ["a,b", "c"],
        '"say ""hi""",x': ['say "hi"', "x"], '"""",': ['"', ""], r'a\,b\"': ["a\\", 'b\\"'], r'"\",c': ["\\", "c"],
        '"open,c': None, 'a,"': None, '"a"",b': None, '"a"b,c': None, 'é,"ü,\U0001f600"': ["é", "ü,\U0001f600"],
    }
    rows = spark.createDataFrame([(c,) for c in cases], "line string").select("line", split_fields(F.col("line")).alias("f"))
    assert {r.line: r.f for r in rows.collect()} == cases


def test_columns_come_from_each_files_header(spark):
    tickets = drops.import_tickets(drop(
        spark,
        [HEADER, '1,P1,NY,2015-07-01,14,"5 Ave, ""rear""",2001', " 2 ,P2, ny,,x,,99999999999"],
        ["Street Name,Other,Vehicle Year,Plate ID,Summons Number", 'Elm \\ St,z, 1999 ,"P,3",3'],
        ["Plate ID", "P4"], [HEADER],
    )).collect()
    assert [(r.line_id, r.summons_number, r.plate_id, r.registration_state, r.issue_date, r.violation_code, r.street_name,
             r.vehicle_year, r.reason) for r in sorted(tickets, key=lambda r: r.line_id)] == [
        (1, 1, "P1", "NY", "2015-07-01", 14, '5 Ave, "rear"', 2001, None),
        (2, 2, "P2", " ny", None, None, None, None, None),
        (4, 3, "P,3", None, None, None, "Elm \\ St", 1999, None),
        (6, None, "P4", None, None, None, None, None, "summons number is no integer")]
    assert all(r.loaded_at == DELIVERED and (r.value is None) == (r.reason is None) for r in tickets)


def test_rejected_lines_are_stored_with_a_reason(spark, tmp_path):
    good, bad = "7,P,NY,2015-07-01,1,x,2000", {
        "": "empty line", "7,P": "too few fields", "7,P,NY,2015-07-01,1,x,2000,": "too many fields",
        '7,P,NY,2015-07-01,1,"x,2000': "unclosed quote", "7.0,P,NY,2015-07-01,1,x,2000": "summons number is no integer",
        "9223372036854775808,P,NY,2015-07-01,1,x,2000": "summons number is no integer"}
    drop(spark, [HEADER, good, *bad, good]).write.parquet(f"{tmp_path}/ticket_drop.parquet")
    found = drops.tickets_csv_import(spark, str(tmp_path), f"{tmp_path}/out")
    assert found.columns == ["line_id", *TICKETS.names] and [r.line_id for r in found.orderBy("line_id").collect()] == [1, 8]
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected=true")
    assert {r.value: r.reason for r in rejected.collect()} == bad


def tickets(spark, rows):
    base = {f.name: None for f in TICKETS} | {"loaded_at": DELIVERED}
    return spark.createDataFrame([tuple((base | {"summons_number": n, "issue_date": d}).values()) for n, d in rows], TICKETS)


def counts(report):
    return {str(r.issue_month)[:7]: tuple(r)[1:] for r in report.collect()}


@pytest.mark.parametrize("stop", ["stage", "publish"])
def test_a_load_that_stops_loses_nothing_and_can_run_again(spark, tmp_path, monkeypatch, stop):
    target = str(tmp_path)
    rates.ingest_load(spark, tickets(spark, [(1, "2015-06-01"), (2, "2015-07-01"), (3, "2015-07-02")]), target)
    load = tickets(spark, [(2, "2015-07-01"), (4, "2015-07-09"), (5, "2015-08-01"), (6, "soon")])
    work = getattr(rates, stop)

    def interrupted(*args):
        if stop == "stage":
            work(*args)  # the new files are there, but not published
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(rates, stop, interrupted)
        with pytest.raises(KeyboardInterrupt):
            rates.ingest_load(spark, load, target)
    assert sorted(r.summons_number for r in rates.read_ingested(spark, target).collect()) == [1, 2, 3]

    files = manifest(spark, f"{target}/tickets")
    assert counts(rates.ingest_load(spark, load, target)) == {
        "2015-06": (1, 0, 1, False), "2015-07": (2, 1, 3, True), "2015-08": (0, 1, 1, True)}
    assert manifest(spark, f"{target}/tickets")["2015-06-01"] == files["2015-06-01"]
    assert counts(rates.ingest_load(spark, load, target)) == {
        "2015-06": (1, 0, 1, False), "2015-07": (3, 0, 3, True), "2015-08": (1, 0, 1, True)}
    assert sorted(r.summons_number for r in rates.read_ingested(spark, target).collect()) == [1, 2, 3, 4, 5]
    assert [r.summons_number for r in spark.read.parquet(f"{target}/quarantine").collect()] == [6]


def test_a_drop_delivered_twice_adds_nothing(spark, data_root, tmp_path):
    folder, target = f"{data_root}/odd", str(tmp_path / "table")
    first = drops.tickets_ingest_incremental(spark, folder, target).collect()
    quarantine = spark.read.parquet(f"{target}/quarantine").count()
    again = drops.tickets_ingest_incremental(spark, folder, target).collect()
    assert {(r.issue_month, r.rows_after, r.rows_after, 0) for r in first} == {
        (r.issue_month, r.rows_before, r.rows_after, r.rows_added) for r in again}
    assert spark.read.parquet(f"{target}/quarantine").count() == quarantine
    reasons = {r.reason for r in spark.read.parquet(f"{target}/quarantine").select("reason").distinct().collect()}
    assert {"too few fields", "missing issue_date"} <= reasons


def test_a_correction_moves_its_summons_to_another_month(spark):
    def load(day, *rows):
        base = {f.name: None for f in TICKETS} | {"loaded_at": dt.datetime(2015, 8, day)}
        return spark.createDataFrame([tuple((base | dict(zip(("summons_number", "registration_state", "issue_date", "violation_code"),
                                                             r))).values()) for r in rows], TICKETS)

    stored = load(1, (1, "NY", "2015-06-05", 1), (2, "NY", "2015-06-06", 1), (2, "NJ", "2015-06-07", 2), (3, None, "2015-06-07", 1))
    drop = load(2, (1, "NY", "07/01/2015", 1), (2, "NY", "soon", 9), (4, "NY", "2015-07-02", None), (4, "NY", "2015-07-02", None))
    found = {(r.state_id, str(r.issue_month)[:7]): (r.n_before, r.n) for r in drops.refreshed_counts(stored, drop).collect()}
    assert found == {("NY", "2015-06"): (1, 0), ("NJ", "2015-06"): (1, 1), ("NY", "2015-07"): (0, 2)}
