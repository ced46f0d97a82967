import pytest

from tests.builders import small_sources
from vitrine.plans import refresh
from vitrine.plans.warehouse import Warehouse
from vitrine.sources import sinks


def test_publish_switches_versions_and_keeps_old_on_failure(spark, work_dir):
    root = f"{work_dir}/wh"
    one = spark.createDataFrame([(1,)], "v int")
    two = spark.createDataFrame([(2,)], "v int")
    sinks.publish_tables(spark, root, {"t": one})
    assert [r.v for r in sinks.read_published(spark, root, "t").collect()] == [1]

    def refuse(_):
        raise RuntimeError("refused")
    with pytest.raises(RuntimeError):
        sinks.publish_tables(spark, root, {"t": two}, validate=refuse)
    assert [r.v for r in sinks.read_published(spark, root, "t").collect()] == [1]
    sinks.publish_tables(spark, root, {"t": two})
    assert [r.v for r in sinks.read_published(spark, root, "t").collect()] == [2]


def test_refresh_twice_gives_identical_tables(spark, work_dir):
    w = Warehouse(small_sources(spark))
    first = {r.table_name: r.row_count for r in refresh.refresh_warehouse(w, work_dir).collect()}
    second = {r.table_name: r.row_count for r in refresh.refresh_warehouse(w, work_dir).collect()}
    assert first == second
    assert first["fact_store_sales"] == 5 and first["dim_store"] == 3 and first["store_daily"] == 2
    daily = sinks.read_published(spark, work_dir, "store_daily")
    assert daily.count() == 2
    version = sinks.live_version(spark, work_dir)
    quarantine = spark.read.parquet(f"{work_dir}/versions/{version}/reports/quarantine")
    assert {"no_receipt", "overflow", "unknown_store", "missing_customer"} <= {
        r.reason for r in quarantine.select("reason").distinct().collect()}


def test_strict_refresh_refuses_findings(spark, work_dir):
    w = Warehouse(small_sources(spark))
    with pytest.raises(refresh.ValidationError):
        refresh.refresh_warehouse(w, work_dir, strict=True)
    assert sinks.live_version(spark, work_dir) is None


def test_publish_empty_input_publishes_empty_table_unless_skipped(spark, work_dir):
    w = Warehouse(small_sources(spark))
    assert refresh.publish_store_daily(w, work_dir).count() == 2
    empty = Warehouse(small_sources(spark, receipt_lines=[]))
    assert refresh.publish_store_daily(empty, work_dir, skip_if_empty=True).count() == 2
    assert refresh.publish_store_daily(empty, work_dir).count() == 0


def test_insert_missing_is_idempotent(spark, work_dir):
    target = f"{work_dir}/fact"
    spark.createDataFrame([(1, "ancien")], "sale_line_id bigint, p string").write.parquet(target)
    incoming = spark.createDataFrame([(1, "new"), (2, "new")], "sale_line_id bigint, p string")
    refresh.load_new_sale_lines(incoming, target)
    after = refresh.load_new_sale_lines(incoming, target)
    assert sorted(tuple(r) for r in after.collect()) == [(1, "ancien"), (2, "new")]


def test_month_layout_round_trip(spark, work_dir):
    fact = Warehouse(small_sources(spark)).fact_store_sales
    report = refresh.sales_by_month(fact, f"{work_dir}/m")
    assert sorted(tuple(r) for r in report.collect()) == [(202606, 4, 20260626, 20260627),
                                                          (202607, 1, 20260702, 20260702)]
    back = spark.read.parquet(f"{work_dir}/m").drop("sale_month")
    assert sorted(back.select(*fact.columns).collect()) == sorted(fact.collect())


def test_refresh_quarantine_matches_issues_and_staging_is_removed(spark, work_dir):
    import os
    from vitrine.plans import quality
    w = Warehouse(small_sources(spark))
    refresh.refresh_warehouse(w, work_dir).collect()
    base = f"{work_dir}/versions/{sinks.live_version(spark, work_dir)}"
    assert not os.path.exists(f"{base}/staging/checked_sale_lines")
    staged = {(r.sale_line_id, r.reason) for r in
              spark.read.parquet(f"{base}/reports/quarantine").select("sale_line_id", "reason").collect()}
    direct = {(r.sale_line_id, r.reason) for r in
              quality.sale_line_issues(w).select("sale_line_id", "reason").collect()}
    assert staged == direct
    assert {(14, "overflow"), (15, "no_receipt"), (16, "unknown_store"), (12, "missing_customer"),
            (11, "missing_cost")} <= staged
    report = {(r.check, r.table_name, r.column_name)
              for r in spark.read.parquet(f"{base}/reports/validation").collect()}
    assert ("overflow", "fact_store_sales", "net_amount") in report
    assert ("foreign_key", "fact_store_sales", "store_id") in report


def test_queries_read_the_live_tables(spark, work_dir):
    days = lambda n: spark.range(n).withColumnRenamed("id", "day")
    sinks.publish_tables(spark, work_dir, {"days": days(3), "others": days(9)})
    sinks.publish_tables(spark, work_dir, {"days": days(5)})
    assert sinks.read_query(spark, work_dir, "SELECT count(*) FROM days JOIN others USING (day)").first()[0] == 5
    assert not spark.catalog.tableExists("days")


def test_refreshed_facts_are_sorted_for_their_reads(spark, work_dir):
    refresh.refresh_warehouse(Warehouse(small_sources(spark)), work_dir).collect()
    for name, by in refresh.READ_ORDER.items():
        files = (sinks.read_published(spark, work_dir, name).select("_metadata.file_name", *by)
                 .groupBy("file_name").agg({by[0]: "min"}).orderBy("file_name").collect())
        assert [r[1] for r in files] == sorted(r[1] for r in files)
