"""Plan shape: scans read only what they need, no row-at-a-time Python, no
Cartesian products, and results do not depend on the input partitioning."""

from __future__ import annotations

import pytest

from quarry.plans import clicks, rankers, ranking, rates
from quarry.sources.tables import read_table

from comparing import as_bag


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    rates.state_month_ticket_counts, rates.monthly_count_difference, rates.ticket_state_names,
    ranking.listing_ndcg_at5, ranking.pairwise_accuracy, ranking.pairwise_differences,
    ranking.rank_within_listing, clicks.click_null_counts,
    rankers.single_feature_ndcg,
])
def test_no_python_rows_or_cartesian_products(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ticket_scan_is_pruned(spark, data_root):
    df = rates.state_month_ticket_counts(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<registration_state:string,issue_date:string>" in plan


def test_state_filter_reaches_the_scan(spark, data_root):
    df = rates.monthly_count_difference(spark, f"{data_root}/sf0.001")
    assert "PushedFilters: [IsNotNull(registration_state)]" in _plan(df)


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    plan = _plan(ranking.top5_per_listing(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_results_ignore_input_partitioning(spark, data_root):
    folder = f"{data_root}/odd"
    clicks_df = read_table(spark, folder, "clicklog")
    from quarry.operators.ranking import runs
    a = runs(clicks_df, "listing_id", "row_id").collect()
    b = runs(clicks_df.repartition(11), "listing_id", "row_id").collect()
    assert as_bag(a) == as_bag(b)
