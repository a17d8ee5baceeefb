"""Parking-ticket jobs: populations, monthly counts, the per-resident rate report,
typed ingest with quarantine (whole tables or one weekly load at a time), and
the current-version table kept as numbered snapshots.

Tickets are the large fact table; cities is a small, fixed dimension.  Every
report aggregates tickets first (partial aggregation on each map task) and only
then meets the dimension, so the shuffle carries one row per state and month
per task instead of one row per ticket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import lenient_int, strip_space, year_month
from quarry.operators.joins import latest_per_key, lookup_replace
from quarry.operators.series import period_difference
from quarry.sources.published import manifest, publish, read_published, stage
from quarry.sources.sinks import save_new_table
from quarry.sources.tables import TICKETS, read_table
from quarry.workspace import cut_lineage, fresh_dir, versions as snapshot_versions


# ---------------------------------------------------------------- operators

def population_totals(cities: DataFrame) -> DataFrame:
    """Sum of usable city populations per state code (state_id, population).

    A population is usable when its text is a plain integer or decimal numeral
    (decimals cut toward zero) within 32-bit range; states with none drop out.
    """
    usable = (cities.where(F.col("state_id").isNotNull())
                    .select("state_id", lenient_int(F.col("population")).alias("p"))
                    .where(F.col("p").isNotNull()))
    return usable.groupBy("state_id").agg(F.sum(F.col("p").cast("long")).alias("population"))


def state_names(cities: DataFrame) -> DataFrame:
    """One name per state code: the greatest state_name listed for it."""
    return (cities.where(F.col("state_id").isNotNull())
                  .groupBy("state_id").agg(F.max("state_name").alias("state_name")))


def monthly_counts(tickets: DataFrame, key: str = "registration_state",
                   date: str = "issue_date") -> DataFrame:
    """Ticket rows per code and month; months without tickets give no row."""
    return (tickets.select(F.col(key), year_month(F.col(date)).alias("year_month"))
                   .groupBy(key, "year_month").agg(F.count(F.lit(1)).alias("n")))


def monthly_rate_report(tickets: DataFrame, cities: DataFrame) -> DataFrame:
    """Tickets per resident by state and month with the change from the previous month.

    Only codes equal to a state with a population are kept.  rate is NULL when
    the population is 0; diff_pct is the unsigned change of rate against the
    state's previous month that has tickets.
    """
    counts = monthly_counts(tickets.where(F.col("registration_state").isNotNull()))
    return rate_report_from_counts(counts, cities)


def state_dimension(cities: DataFrame) -> DataFrame:
    """(state_id, state_name, population) for states with a usable population, in one pass.

    The name is the greatest listed for the code; the population sums the
    usable values only (NULL when there are none, and such states drop out).
    """
    dim = (cities.where(F.col("state_id").isNotNull())
                 .groupBy("state_id")
                 .agg(F.max("state_name").alias("state_name"),
                      F.sum(lenient_int(F.col("population")).cast("long")).alias("population")))
    return dim.where(F.col("population").isNotNull())


TICKETS_TYPED = T.StructType(
    [T.StructField(f.name, T.DateType() if f.name == "issue_date" else f.dataType, True)
     for f in TICKETS.fields] + [T.StructField("issue_month", T.DateType(), True)])


def rate_report_from_counts(counts: DataFrame, cities: DataFrame) -> DataFrame:
    """The rate report from ticket counts (registration_state, year_month, n)."""
    counts = (counts.where(F.col("registration_state").isNotNull())
                    .withColumnRenamed("registration_state", "state_id"))
    dim = state_dimension(cities)
    report = (counts.join(dim, "state_id", "inner")
                    .withColumn("rate", F.try_divide(F.col("n").cast("double"),
                                                     F.col("population").cast("double"))))
    report = period_difference(report, "state_id", "year_month", "rate")
    return report.select("state_id", "state_name", "year_month", "n", "population", "rate",
                         "diff_pct")


def order_report(report: DataFrame) -> DataFrame:
    """State name descending, then month ascending (code breaks ties)."""
    return report.orderBy(F.desc("state_name"), F.asc("year_month"), F.asc("state_id"))


def format_report(report: DataFrame) -> DataFrame:
    """Text form of the report with the classic column names and fixed decimals."""
    return report.select(
        F.col("state_name").alias("State Name"),
        F.col("year_month").alias("Year-Month"),
        F.format_number("rate", 8).alias("Ratio"),
        F.format_number("diff_pct", 2).alias("Difference (%)"),
    )


_DATE_FORMS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd", 10),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00\.000$", "yyyy-MM-dd", 10),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy", 10),
]


def parse_issue_date(col) -> F.Column:
    """Calendar date of an issue-date text in one of its three written forms, else NULL."""
    t = strip_space(col)
    out = F.lit(None).cast("date")
    for regex, fmt, width in reversed(_DATE_FORMS):
        out = F.when(t.rlike(regex), F.try_to_date(F.substring(t, 1, width), fmt)).otherwise(out)
    return out


def split_valid_tickets(tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): typed valid rows without exact repeats, and rejected rows.

    Valid rows get issue_date as a date and issue_month, the first day of its
    month; every other column stays exactly as read.  Rejected rows keep their
    text date and carry a ``reason``.
    """
    parsed = tickets.withColumn("__d", parse_issue_date(F.col("issue_date")))
    cols = [c for c in tickets.columns]
    valid = (parsed.where(F.col("__d").isNotNull())
                   .withColumn("issue_date", F.col("__d"))
                   .withColumn("issue_month", F.trunc("__d", "month"))
                   .select(*cols, "issue_month")
                   .dropDuplicates())
    reason = (F.when(F.col("issue_date").isNull(), "missing issue_date")
               .when(strip_space(F.col("issue_date")) == "", "empty issue_date")
               .otherwise("unreadable issue_date"))
    rejected = parsed.where(F.col("__d").isNull()).select(*cols, reason.alias("reason"))
    return valid, rejected


def merge_current(current: DataFrame | None, loads: DataFrame) -> DataFrame:
    """Current version per summons_number after applying ``loads`` to ``current``.

    The latest loaded_at wins, then the greatest violation_code (NULL lowest);
    the remaining columns only make the choice total, so merging the same
    loads again changes nothing.
    """
    rows = loads if current is None else current.unionByName(loads)
    order = ["loaded_at", "violation_code"] + [c for c in rows.columns
                                               if c not in ("loaded_at", "violation_code")]
    return latest_per_key(rows, "summons_number", order)


# -------------------------------------------------------------------- jobs

def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


def state_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total usable population per state code of the city table."""
    return population_totals(read_table(spark, data_dir, "cities"))


def state_month_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket rows per exact registration-state value (NULL included) and month."""
    return monthly_counts(_tickets(spark, data_dir))


def monthly_count_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsigned change of each state's monthly count against its previous month with tickets."""
    counts = monthly_counts(_tickets(spark, data_dir).where(F.col("registration_state").isNotNull()))
    out = period_difference(counts, "registration_state", "year_month", "n",
                            prev_period="prev_month")
    return out.select("registration_state", "year_month", "n", "prev_month", "diff_pct")


def ticket_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticket with its state code replaced by the state's name where one is known."""
    tickets = _tickets(spark, data_dir).select("summons_number", "registration_state")
    names = state_names(read_table(spark, data_dir, "cities"))
    return lookup_replace(tickets, "registration_state", names, "state_id", "state_name",
                          "state_label")


def ticket_rate_report(spark: SparkSession, data_dir: str, table: str | None = None,
                       path: str | None = None) -> DataFrame:
    """Monthly tickets per resident by state, stored as a new table, in report order.

    The table is created at ``path`` (default: a new folder in the shared work
    area) and the job fails if it exists already.
    """
    report = monthly_rate_report(_tickets(spark, data_dir), read_table(spark, data_dir, "cities"))
    path = path or fresh_dir(spark, "ticket_rate_report")
    table = table or "ticket_rate_report_" + path.rsplit("-", 1)[-1]
    stored = save_new_table(report, table, path)
    return order_report(stored)


def read_ingested(spark: SparkSession, target: str, months: set[str] | None = None) -> DataFrame:
    """The typed tickets that ``ingest_load`` keeps under ``target``, or those of some issue months."""
    return read_published(spark, f"{target}/tickets", TICKETS_TYPED, "issue_month", months)


def ingest_load(spark: SparkSession, loads: DataFrame, target: str, load_id: str | None = None,
                set_aside: DataFrame | None = None) -> DataFrame:
    """Merge one load of raw tickets into the typed table under ``target``.

    Only the issue months present in the load are rewritten: each becomes the
    distinct union of its stored rows and the load's valid rows, so exact
    repeats collapse across loads too and a rerun of the same load changes
    nothing.  New months are written beside the stored ones and published all
    at once, so a load that stops halfway loses nothing and can be run again.

    Rejected rows are added to ``target``/quarantine under a folder per load,
    named by ``load_id`` or by default by a digest of them; ``set_aside`` adds
    rows that were rejected before, with a ``reason``.  Returns one row per
    month of the table: issue_month, rows_before, rows_added, rows_after, and
    whether the load had it rewritten.
    """
    table = f"{target}/tickets"
    valid, rejected = split_valid_tickets(loads)
    valid = cut_lineage(valid)
    if set_aside is not None:
        rejected = rejected.unionByName(set_aside, allowMissingColumns=True)
    if load_id is None:
        n, digest = rejected.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
        load_id = f"{n}-{digest or 0}"
    rejected.write.mode("overwrite").parquet(f"{target}/quarantine/load={load_id}")

    before = manifest(spark, table)
    months = {str(r[0]) for r in valid.select("issue_month").distinct().collect()}
    stored = read_ingested(spark, target, months)
    merged = stored.unionByName(valid).dropDuplicates() if months & set(before) else valid
    staged = stage(merged.repartitionByRange("issue_month", "summons_number"), table, "issue_month") if months else {}
    publish(spark, table, staged)
    counts = [(month, before.get(month, ("", 0))[1], rows, month in staged)
              for month, (_, rows) in (before | staged).items()]
    report = spark.createDataFrame(counts, "month string, rows_before bigint, rows_after bigint, rewritten boolean")
    return report.select(F.col("month").cast("date").alias("issue_month"), "rows_before",
                         (F.col("rows_after") - F.col("rows_before")).alias("rows_added"), "rows_after", "rewritten")


def ticket_rate_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate report as published text: State Name, Year-Month, Ratio (8 decimals)
    and Difference (%) (2 decimals), in report order."""
    report = monthly_rate_report(_tickets(spark, data_dir), read_table(spark, data_dir, "cities"))
    return format_report(order_report(report))


def tickets_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed tickets partitioned by issue month, with unreadable dates quarantined.

    Both outputs are written with dynamic partition overwrite, so rerunning the
    job after a stop rewrites the same partitions and leaves each row once.
    """
    target = target or fresh_dir(spark, "tickets_ingest")
    valid, rejected = split_valid_tickets(_tickets(spark, data_dir))
    # Range partitioning on (month, summons) gives each task a contiguous slice:
    # few month folders per task, and a month with many tickets spans several tasks.
    (valid.repartitionByRange("issue_month", "summons_number").write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic")
          .partitionBy("issue_month").parquet(f"{target}/tickets"))
    rejected.write.mode("overwrite").parquet(f"{target}/quarantine")
    cols = [f.name for f in TICKETS.fields] + ["issue_month"]
    return spark.read.parquet(f"{target}/tickets").select(*cols)


def upsert_current(spark: SparkSession, table_dir: str, loads: DataFrame) -> DataFrame:
    """Merge ``loads`` into the current-tickets table at ``table_dir``; return the new version.

    Each merge reads the newest snapshot (folder v=N), keeps the latest version
    of every summons and writes the next free number, so readers of v=N are never
    disturbed and what an interrupted merge left is passed over.  Merging the same loads again yields the same rows.
    """
    versions = snapshot_versions(spark, table_dir)
    current = (spark.read.schema(TICKETS).parquet(f"{table_dir}/v={versions[-1]}")
               if versions else None)
    nxt = max([0, *snapshot_versions(spark, table_dir, unfinished=True)]) + 1
    merge_current(current, loads).write.mode("errorifexists").parquet(f"{table_dir}/v={nxt}")
    return spark.read.schema(TICKETS).parquet(f"{table_dir}/v={nxt}")


def tickets_current(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Current version of every summons after merging the ticket loads into the table."""
    target = target or fresh_dir(spark, "tickets_current")
    return upsert_current(spark, target, _tickets(spark, data_dir))


# ----------------------------------------- the same results as SQL (DuckDB), for tests

_USABLE_POPULATION = r"""
  WITH c AS (SELECT state_id, regexp_replace(population, '^\s+|\s+$', '', 'g') AS t FROM cities
             WHERE state_id IS NOT NULL AND population IS NOT NULL),
  w AS (SELECT state_id, t, regexp_extract(t, '^([+-]?[0-9]*)', 1) AS whole FROM c
        WHERE regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')),
  v AS (SELECT state_id, TRY_CAST(CASE WHEN whole IN ('', '+', '-') THEN '0' ELSE whole END AS INTEGER) AS p FROM w)
"""

STATE_POPULATION_SQL = _USABLE_POPULATION + """
SELECT state_id, CAST(SUM(p) AS BIGINT) AS population FROM v WHERE p IS NOT NULL GROUP BY state_id
"""

_YEAR_MONTH = ("CASE WHEN issue_date IS NULL THEN '' WHEN strpos(issue_date, '-') = 0 THEN issue_date "
               "ELSE array_to_string(string_split(issue_date, '-')[1:2], '-') END")

STATE_MONTH_TICKET_COUNTS_SQL = f"""
SELECT registration_state, {_YEAR_MONTH} AS year_month, COUNT(*) AS n
FROM tickets GROUP BY 1, 2
"""

MONTHLY_COUNT_DIFFERENCE_SQL = f"""
WITH c AS (SELECT registration_state, {_YEAR_MONTH} AS year_month, COUNT(*) AS n
           FROM tickets WHERE registration_state IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(year_month) OVER w AS prev_month, lag(n) OVER w AS prev_n FROM c
      WINDOW w AS (PARTITION BY registration_state ORDER BY year_month))
SELECT registration_state, year_month, n, prev_month,
       CASE WHEN prev_n IS NULL THEN NULL WHEN n = prev_n THEN 0.0
            ELSE 100.0 * (1 - least(n, prev_n)::DOUBLE / greatest(n, prev_n)) END AS diff_pct
FROM l
"""

TICKET_STATE_NAMES_SQL = """
WITH m AS (SELECT state_id, max(state_name) AS state_name FROM cities
           WHERE state_id IS NOT NULL GROUP BY 1)
SELECT t.summons_number, t.registration_state, coalesce(m.state_name, t.registration_state) AS state_label
FROM tickets t LEFT JOIN m ON t.registration_state = m.state_id
"""

TICKET_RATE_REPORT_SQL = _USABLE_POPULATION + f""",
pop AS (SELECT state_id, CAST(SUM(p) AS BIGINT) AS population FROM v WHERE p IS NOT NULL GROUP BY 1),
nm AS (SELECT state_id, max(state_name) AS state_name FROM cities WHERE state_id IS NOT NULL GROUP BY 1),
cnt AS (SELECT registration_state AS state_id, {_YEAR_MONTH} AS year_month, COUNT(*) AS n
        FROM tickets WHERE registration_state IS NOT NULL GROUP BY 1, 2),
r AS (SELECT cnt.state_id, nm.state_name, cnt.year_month, cnt.n, pop.population,
             CASE WHEN pop.population = 0 THEN NULL ELSE cnt.n::DOUBLE / pop.population END AS rate
      FROM cnt JOIN pop ON cnt.state_id = pop.state_id LEFT JOIN nm ON cnt.state_id = nm.state_id),
l AS (SELECT *, lag(rate) OVER (PARTITION BY state_id ORDER BY year_month) AS prev FROM r)
SELECT state_id, state_name, year_month, n, population, rate,
       CASE WHEN prev IS NULL OR rate IS NULL THEN NULL WHEN rate = prev THEN 0.0
            ELSE 100.0 * (1 - least(rate, prev) / greatest(rate, prev)) END AS diff_pct
FROM l
"""

TICKETS_INGEST_SQL = r"""
WITH p AS (SELECT *, regexp_replace(issue_date, '^\s+|\s+$', '', 'g') AS t FROM tickets),
d AS (SELECT *, CASE
        WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(t, '%Y-%m-%d')::DATE
        WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00\.000$') THEN try_strptime(t[1:10], '%Y-%m-%d')::DATE
        WHEN regexp_matches(t, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(t, '%m/%d/%Y')::DATE
      END AS d FROM p)
SELECT DISTINCT summons_number, plate_id, registration_state, plate_type, d AS issue_date, violation_code,
       vehicle_body_type, vehicle_make, issuing_agency, street_name, violation_time, vehicle_year, loaded_at,
       date_trunc('month', d)::DATE AS issue_month
FROM d WHERE d IS NOT NULL
"""

TICKETS_CURRENT_SQL = """
SELECT summons_number, plate_id, registration_state, plate_type, issue_date, violation_code,
       vehicle_body_type, vehicle_make, issuing_agency, street_name, violation_time, vehicle_year, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY summons_number
        ORDER BY loaded_at DESC, violation_code DESC NULLS LAST, summons_number DESC NULLS LAST,
                 plate_id DESC NULLS LAST, registration_state DESC NULLS LAST, plate_type DESC NULLS LAST,
                 issue_date DESC NULLS LAST, vehicle_body_type DESC NULLS LAST, vehicle_make DESC NULLS LAST,
                 issuing_agency DESC NULLS LAST, street_name DESC NULLS LAST, violation_time DESC NULLS LAST,
                 vehicle_year DESC NULLS LAST) AS rn FROM tickets) WHERE rn = 1
"""
