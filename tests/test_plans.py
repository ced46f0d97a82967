"""Physical plans of the main jobs: pruned scans, no Python or Cartesian
operators, no unpartitioned window over a fact."""

import re

import pytest

from tests.conftest import sample
from vitrine import jobs
from vitrine.plans import quality


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["store_daily_signed", "kpi_net_revenue", "kpi_return_rate",
                                  "check_foreign_keys", "geography_rollup", "top_products_by_country",
                                  "build_fact_returns", "customer_behavior_by_country"])
def test_no_python_or_cartesian_operators(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sample("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_sales_scan_reads_only_needed_columns(spark):
    df = jobs.kpi_units_sold(spark, sample("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    # The line scan must not read the line timestamps, which the fact never uses.
    schema_parts = [ln[ln.index("ReadSchema"):] for ln in text.splitlines()
                    if "ReadSchema" in ln and "receipt_id" in ln]
    assert schema_parts and all("updated_at" not in s for s in schema_parts)


def test_store_join_is_broadcast(spark):
    text = plan_text(jobs.store_daily_signed(spark, sample("sf0.001")))
    assert "BroadcastHashJoin" in text or "broadcast" in text.lower()


@pytest.mark.parametrize("name", ["store_daily_signed", "kpi_net_revenue", "kpi_stockout_rate",
                                  "check_foreign_keys", "customer_behavior_by_country",
                                  "geography_rollup", "kpi_online_share", "quarantine_sale_lines"])
def test_no_single_partition_exchange(spark, name):
    df = getattr(jobs, name)(spark, sample("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    assert "SinglePartition" not in plan_text(df)


def grouped_by(df, key):
    """Whether a step groups rows by ``key``, and so holds them a second time."""
    return re.search(rf"Aggregate\(keys?=\[[^\]]*\b{key}#", plan_text(df)) is not None


def test_sale_lines_are_held_once_for_the_receipt_join(spark):
    assert not grouped_by(jobs.top_products_by_country(spark, sample("sf0.001")), "receipt_id")


def test_checked_lines_are_held_once_for_the_receipt_join(spark):
    assert not grouped_by(quality.sale_line_issues(jobs.warehouse(spark, sample("sf0.001"))), "receipt_id")


def test_purchase_lines_are_held_once_for_the_order_join(spark):
    assert not grouped_by(jobs.replenishment_plan(spark, sample("sf0.001")), r"order_id#\d+L, id")
