"""Jobs that write their tables, and overflow checks on all sale lines."""

import datetime as dt
from decimal import Decimal as D

from tests.builders import LINES, small_sources
from vitrine import jobs
from vitrine.plans import forecast, quality

NOON = dt.datetime(2026, 7, 1, 12)


def test_overflow_is_reported_without_a_receipt(spark):
    lines = [*LINES, (90, 12345, 1, 10000, D("9999999.99"), D("1.00"), NOON, NOON)]
    priced = quality.priced_lines(small_sources(spark, receipt_lines=lines).receipt_lines)
    assert {r.sale_line_id for r in priced.where("not amounts_fit").collect()} == {14, 90}


def test_overflowing_lines_are_quarantined_beside_the_fact(spark, work_dir):
    sources = small_sources(spark)
    for name in ("receipt_lines", "receipts"):
        sources.table(name).write.parquet(f"{work_dir}/{name}.parquet")
    fact = jobs.build_fact_store_sales(spark, work_dir)
    assert sorted(r.sale_line_id for r in fact.collect()) == [10, 11, 12, 13, 16]
    quarantine = fact.inputFiles()[0].rsplit("/", 2)[0] + "/quarantine"
    assert [r.sale_line_id for r in spark.read.parquet(quarantine).collect()] == [14]


def test_a_store_without_sales_keeps_its_stock_row(spark):
    stock = spark.createDataFrame([(1, 50), (2, 7)], "store_id long, stock_units long")
    predicted = spark.createDataFrame([(1, 5.0)], "store_id long, prediction double")
    rows = {r.store_id: r.cover_days for r in forecast.stock_cover(stock, predicted).collect()}
    assert rows == {1: 10.0, 2: None}
