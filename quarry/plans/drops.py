"""Weekly ticket drops: CSV files as delivered, imported by column name and merged into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.series import period_difference
from quarry.plans import rates
from quarry.sources.csv_lines import read_csv_lines
from quarry.sources.published import manifest
from quarry.sources.tables import TICKETS, read_table
from quarry.workspace import fresh_dir

# The published names of the ticket columns: 'Summons Number' for summons_number.
HEADERS = {f.name: f.name.replace("_", " ").title().replace("Id", "ID") for f in TICKETS if f.name != "loaded_at"}


def whole_number(text: F.Column, kind: str) -> F.Column:
    """An integer written with or without spaces around it; NULL for other text and for values out of range."""
    return F.when(text.rlike("^ *[+-]?[0-9]+ *$"), F.trim(text).try_cast(kind))


def import_tickets(lines: DataFrame) -> DataFrame:
    """Typed tickets from the CSV lines of a drop: line_id, the ticket columns, and ``reason`` with the ``value``.

    Text stays as written.  Lines that cannot be read, or whose summons number
    is no 64-bit integer, have a reason and keep their text in ``value``; good
    lines have neither.
    """
    rows = read_csv_lines(lines, HEADERS, "file_id", "line_id", "value")
    numbers = {f.name: whole_number(F.col(f.name), f.dataType.simpleString()) for f in TICKETS
               if f.name != "loaded_at" and f.dataType.simpleString() != "string"}
    typed = rows.withColumns(numbers)
    reason = F.coalesce("reason", F.when(F.col("summons_number").isNull(), "summons number is no integer"))
    return (typed.withColumn("reason", reason)
                 .select("line_id", *TICKETS.names, "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")))


def read_drop(spark: SparkSession, data_dir: str, target: str) -> tuple[DataFrame, DataFrame]:
    """(tickets, rejected lines) of the drop, parsed once and stored in the new folder ``target``."""
    imported = import_tickets(read_table(spark, data_dir, "ticket_drop"))
    imported.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(target)
    stored = spark.read.schema(imported.schema.add("rejected", "boolean")).parquet(target)
    rejected = stored.where("rejected").select("line_id", "loaded_at", "value", "reason")
    return stored.where("not rejected").select("line_id", *TICKETS.names), rejected


def refreshed_counts(stored: DataFrame, drop: DataFrame) -> DataFrame:
    """(state_id, issue_month, n_before, n): summonses per state and month without and with the drop.

    Each summons counts once, in its version with the latest load, then the
    greatest violation code, issue date and state.  Both versions, of the stored
    tickets alone and of all, come from one pass that aggregates before it
    shuffles.  Tickets without a readable issue date do not count.
    """
    cols = ["summons_number", "loaded_at", "violation_code", rates.parse_issue_date(F.col("issue_date")).alias("issued"),
            "registration_state"]
    rows = stored.select(*cols, F.lit(True).alias("old")).unionByName(drop.select(*cols, F.lit(False).alias("old")))
    version = F.struct(*(c for c in rows.columns if c not in ("summons_number", "old")))
    latest = rows.where("issued is not null").groupBy("summons_number").agg(
        F.max(version).alias("now"), F.max(F.when(F.col("old"), version)).alias("before"))
    counted = latest.select(F.explode(F.array(*(
        F.struct(F.col(f"{v}.registration_state").alias("state_id"), F.trunc(f"{v}.issued", "month").alias("issue_month"),
                 F.lit(int(v == "before")).alias("before"), F.lit(int(v == "now")).alias("now"))
        for v in ("before", "now")))).alias("c")).select("c.*")
    return counted.where("state_id is not null").groupBy("state_id", "issue_month").agg(
        F.sum("before").alias("n_before"), F.sum("now").alias("n"))


# -------------------------------------------------------------------- jobs

def tickets_csv_import(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed tickets of a drop's CSV files, whatever their column order; rejected lines are stored with a reason."""
    return read_drop(spark, data_dir, target or fresh_dir(spark, "tickets_csv_import"))[0]


def tickets_ingest_incremental(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the drop into the typed ticket table and report, per issue month, the rows before, added and after.

    The table under ``target`` is built from the stored tickets if it does not
    exist yet.  Only months with tickets in the drop are rewritten.
    """
    target = target or fresh_dir(spark, "tickets_incremental")
    if not manifest(spark, f"{target}/tickets"):
        rates.ingest_load(spark, read_table(spark, data_dir, "tickets"), target)
    tickets, rejected = read_drop(spark, data_dir, fresh_dir(spark, "ticket_drop"))
    return rates.ingest_load(spark, tickets.drop("line_id"), target, set_aside=rejected.drop("line_id"))


def ticket_report_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The monthly per-resident report after a drop, each summons counted once, beside the counts before it.

    Written to ``target``/report; lines and tickets that do not count for a
    defect go to ``target``/quarantine with a reason.
    """
    target = target or fresh_dir(spark, "ticket_report_refresh")
    tickets = read_table(spark, data_dir, "tickets")
    drop, lines = read_drop(spark, data_dir, f"{target}/drop")
    rejected = rates.split_valid_tickets(tickets.unionByName(drop.drop("line_id")))[1]
    rejected.unionByName(lines, allowMissingColumns=True).write.parquet(f"{target}/quarantine")

    counts = refreshed_counts(tickets, drop).join(rates.state_dimension(read_table(spark, data_dir, "cities")), "state_id")
    counts = counts.withColumn("rate", F.try_divide(F.col("n").cast("double"), F.col("population").cast("double")))
    # Months that the drop emptied are listed, but the next month is not compared with them.
    report = period_difference(counts.where("n > 0"), "state_id", "issue_month", "rate").unionByName(
        counts.where("n = 0"), allowMissingColumns=True)
    report.select("state_id", "state_name", "issue_month", "n_before", "n", "population", "rate", "diff_pct").write.parquet(
        f"{target}/report")
    return spark.read.parquet(f"{target}/report")


# ----------------------------------------- the same results as SQL (DuckDB), for tests

def _field(name: str) -> str:
    return f"nullif(f[list_position(h, '{HEADERS[name]}')], '')"


def _number(name: str, kind: str) -> str:
    return f"CASE WHEN regexp_matches({_field(name)}, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim({_field(name)}) AS {kind}) END"


_FIELDS = r"""list_transform(regexp_extract_all(',' || {0}, ',(?:"[^"]*(?:""[^"]*)*"|[^",][^,]*|)'),
    lambda x: CASE WHEN starts_with(x, ',"') THEN replace(x[3:-2], '""', '"') ELSE x[2:] END)"""

TICKETS_CSV_IMPORT_SQL = f"""
WITH heads AS (SELECT file_id, min(line_id) AS first, arg_min(value, line_id) AS header FROM ticket_drop GROUP BY 1),
s AS (SELECT t.*, {_FIELDS.format("header")} AS h, {_FIELDS.format("value")} AS f,
             length(array_to_string(regexp_extract_all(',' || value, ',(?:"[^"]*(?:""[^"]*)*"|[^",][^,]*|)'), '')) AS used
      FROM ticket_drop t JOIN heads USING (file_id) WHERE line_id <> first),
c AS (SELECT line_id, {", ".join(
    f"{_number(f.name, f.dataType.simpleString()) if f.dataType.simpleString() != 'string' else _field(f.name)} AS {f.name}"
    for f in TICKETS if f.name != "loaded_at")}, loaded_at
      FROM s WHERE used = length(value) + 1 AND len(f) = len(h))
SELECT * FROM c WHERE summons_number IS NOT NULL
"""


def _valid_tickets(source: str) -> str:
    return rates.TICKETS_INGEST_SQL.replace("FROM tickets)", f"FROM ({source}))")


TICKETS_INGEST_INCREMENTAL_SQL = f"""
WITH old AS ({_valid_tickets("SELECT * FROM tickets")}),
new AS ({_valid_tickets(f"SELECT * EXCLUDE (line_id) FROM ({TICKETS_CSV_IMPORT_SQL})")}),
n AS (SELECT issue_month, count(*) AS n FROM old GROUP BY 1),
m AS (SELECT issue_month, count(*) AS n FROM (SELECT * FROM old UNION SELECT * FROM new) GROUP BY 1)
SELECT m.issue_month, coalesce(n.n, 0) AS rows_before, m.n - coalesce(n.n, 0) AS rows_added, m.n AS rows_after,
       m.issue_month IN (SELECT issue_month FROM new) AS rewritten
FROM m LEFT JOIN n USING (issue_month)
"""

_LATEST = """SELECT registration_state AS state_id, issue_month, count(*) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY summons_number ORDER BY loaded_at DESC, violation_code DESC NULLS LAST,
                                 issue_date DESC, registration_state DESC NULLS LAST) AS rn FROM {0}) WHERE rn = 1 GROUP BY 1, 2"""

TICKET_REPORT_REFRESH_SQL = f"""
WITH old AS ({_valid_tickets("SELECT * FROM tickets")}),
new AS ({_valid_tickets(f"SELECT * EXCLUDE (line_id) FROM ({TICKETS_CSV_IMPORT_SQL})")}),
b AS ({_LATEST.format("old")}),
a AS ({_LATEST.format("(SELECT * FROM old UNION ALL SELECT * FROM new)")}),
pop AS ({rates.STATE_POPULATION_SQL}),
nm AS (SELECT state_id, max(state_name) AS state_name FROM cities GROUP BY 1),
c AS (SELECT state_id, state_name, issue_month, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n, population,
             coalesce(a.n, 0) / nullif(population, 0)::DOUBLE AS rate
      FROM a FULL JOIN b USING (state_id, issue_month) JOIN pop USING (state_id) JOIN nm USING (state_id)),
l AS (SELECT state_id, issue_month, lag(rate) OVER (PARTITION BY state_id ORDER BY issue_month) AS prev FROM c WHERE n > 0)
SELECT state_id, state_name, issue_month, n_before, n, population, rate,
       CASE WHEN prev IS NOT NULL THEN 100 * (1 - least(rate, prev) / greatest(rate, prev)) END AS diff_pct
FROM c LEFT JOIN l USING (state_id, issue_month)
"""
