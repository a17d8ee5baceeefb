"""Keep the monthly per-resident ticket report current while tickets stream in.

Ticket counts per (registration_state, month) are a streaming aggregation whose
state lives in the checkpoint.  No watermark is set: a ticket loaded months
after its issue date still counts in its issue month, and the state is bounded
by states x months, not by tickets.  Each batch receives the counts it changed
(update mode) and writes the next version of the counts table: the previous
version with those keys replaced.  Version N + 1 is always built from version
N by batch N, so a replayed batch rewrites the same version, and readers take
the newest version only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.plans.rates import monthly_counts, rate_report_from_counts
from quarry.sources.tables import TICKETS
from quarry.streaming.common import file_stream, run_until_caught_up
from quarry.workspace import versions

COUNTS = T.StructType([T.StructField("registration_state", T.StringType()),
                       T.StructField("year_month", T.StringType()),
                       T.StructField("n", T.LongType())])


def update_ticket_counts(spark: SparkSession, source_dir: str, checkpoint: str, counts_path: str,
                         files_per_batch: int = 1) -> None:
    """Fold newly arrived ticket files into the per-state, per-month counts table."""
    counts = monthly_counts(file_stream(spark, source_dir, TICKETS, files_per_batch))

    keys = ["registration_state", "year_month"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*keys, "n")
        prev = spark.read.schema(COUNTS).parquet(f"{counts_path}/v={batch_id}")
        # NULL codes are keys too, so the replacement matches keys null-safely.
        kept = prev.join(changed.select(*keys), [prev[k].eqNullSafe(changed[k]) for k in keys],
                         "left_anti")
        nxt = kept.unionByName(changed)
        nxt.write.mode("overwrite").parquet(f"{counts_path}/v={batch_id + 1}")

    if not versions(spark, counts_path):
        spark.createDataFrame([], COUNTS).write.mode("overwrite").parquet(f"{counts_path}/v=0")
    run_until_caught_up(counts, checkpoint, handle, output_mode="update")


def current_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The counts table as of the last processed batch (its newest version)."""
    newest = versions(spark, counts_path)[-1]
    return spark.read.schema(COUNTS).parquet(f"{counts_path}/v={newest}")


def current_report(spark: SparkSession, counts_path: str, cities: DataFrame) -> DataFrame:
    """The rate report over everything that has arrived so far."""
    return rate_report_from_counts(current_counts(spark, counts_path), cities)
