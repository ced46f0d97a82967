import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import SCHEMAS, WEB
from vitrine.plans import facts
from vitrine.sources.merged import MergedTable
from vitrine.streaming import online_orders as oo

T = dt.datetime


def land(spark, landing, rows):
    """Write one event file into the landing folder (one micro-batch)."""
    spark.createDataFrame(rows, SCHEMAS["web_orders"]).coalesce(1).write.mode("append").parquet(landing)


def event(eid, order, when, status, store=1, net="10.00"):
    return (eid, order, when, when, 1, 1, store, 1, D(net), D("0.00"), status)


def test_live_counts_dedupe_and_late_events(spark, work_dir):
    landing, log, ck = f"{work_dir}/in", f"{work_dir}/log", f"{work_dir}/ck"
    land(spark, landing, [event(1, 1, T(2026, 3, 1, 10), "commandee"),
                          event(1, 1, T(2026, 3, 1, 10), "commandee"),
                          event(2, 2, T(2026, 3, 1, 11), "commandee"),
                          event(3, 3, T(2026, 3, 2, 12), "commandee")])
    # Arrives after an event more than one hour later: may be dropped.
    land(spark, landing, [event(4, 4, T(2026, 3, 1, 9), "commandee"),
                          event(5, 5, T(2026, 3, 2, 11, 30), "commandee"),
                          event(6, 1, T(2026, 3, 1, 12), "expediee")])
    oo.run_to_log(oo.live_order_counts(oo.read_events(spark, landing, 1)), log, ck)
    got = {r.window_start: r.online_orders for r in oo.read_live_order_counts(spark, log).collect()}
    assert got[T(2026, 3, 2)] == 2
    assert got[T(2026, 3, 1)] in (2, 3)


def test_live_counts_restart_neither_loses_nor_double_counts(spark, work_dir):
    landing, log, ck = f"{work_dir}/in", f"{work_dir}/log", f"{work_dir}/ck"
    land(spark, landing, [event(1, 1, T(2026, 3, 1, 10), "commandee")])
    oo.run_to_log(oo.live_order_counts(oo.read_events(spark, landing, 1)), log, ck)
    land(spark, landing, [event(2, 2, T(2026, 3, 1, 10, 30), "commandee"),
                          event(1, 1, T(2026, 3, 1, 10), "commandee")])
    oo.run_to_log(oo.live_order_counts(oo.read_events(spark, landing, 1)), log, ck)
    got = {r.window_start: r.online_orders for r in oo.read_live_order_counts(spark, log).collect()}
    assert got == {T(2026, 3, 1): 2}


def test_upsert_never_rolls_back(spark, work_dir):
    landing, table, ck = f"{work_dir}/in", oo.status_table(f"{work_dir}/table"), f"{work_dir}/ck"
    land(spark, landing, [WEB[0], WEB[1]])
    oo.run_to_table(oo.order_latest_status(oo.read_events(spark, landing, 1)), table, ck)
    land(spark, landing, WEB[2:])
    oo.run_to_table(oo.order_latest_status(oo.read_events(spark, landing, 1)), table, ck)
    got = {r.online_order_id: (r.delivery_status, r.events) for r in table.read(spark).collect()}
    assert got == {500: ("expediee", 2), 501: ("annulee", 2)}


def test_a_stop_while_merging_loses_and_repeats_nothing(spark, work_dir, monkeypatch):
    landing, path, ck = f"{work_dir}/in", f"{work_dir}/table", f"{work_dir}/ck"
    run = lambda: oo.run_to_table(oo.order_latest_status(oo.read_events(spark, landing, 1)), oo.status_table(path), ck)
    land(spark, landing, WEB[:2])
    run()
    land(spark, landing, WEB[2:])
    with monkeypatch.context() as stop:
        def fail(*args):
            raise RuntimeError("stopped")
        stop.setattr(MergedTable, "_switch", fail)
        with pytest.raises(StreamingQueryException):
            run()
    states = lambda: {r.online_order_id: (r.delivery_status, r.events) for r in oo.status_table(path).read(spark).collect()}
    assert states() == {500: ("expediee", 2)}
    run()
    assert states() == {500: ("expediee", 2), 501: ("annulee", 2)}


def test_live_revenue_equals_batch_after_late_first_event(spark, work_dir):
    landing, log, ck = f"{work_dir}/in", f"{work_dir}/log", f"{work_dir}/ck"
    land(spark, landing, [event(2, 7, T(2026, 3, 3, 8), "expediee", store=2, net="25.00")])
    land(spark, landing, [event(1, 7, T(2026, 3, 2, 23), "commandee", store=2, net="25.00"),
                          event(3, 8, T(2026, 3, 3, 9), "commandee", store=2, net="5.00")])
    oo.run_to_log(oo.order_first_seen(oo.read_events(spark, landing, 1)), log, ck)
    live = sorted(tuple(r) for r in oo.read_live_revenue(spark, log).collect())
    events = spark.read.parquet(landing)
    batch = (facts.build_fact_online_sales(events)
             .groupBy("delivering_store_id",
                      F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd").alias("order_date"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("online_revenue")))
    assert live == sorted(tuple(r) for r in batch.collect())
    assert live == [(2, dt.date(2026, 3, 2), 1, D("25.00")), (2, dt.date(2026, 3, 3), 1, D("5.00"))]


def test_live_counts_bounded_by_batch_kpi(spark, work_dir):
    landing, log, ck = f"{work_dir}/in", f"{work_dir}/log", f"{work_dir}/ck"
    land(spark, landing, WEB)
    oo.run_to_log(oo.live_order_counts(oo.read_events(spark, landing)), log, ck)
    live = {r.window_start.date(): r.online_orders for r in oo.read_live_order_counts(spark, log).collect()}
    ordered = spark.createDataFrame(WEB, SCHEMAS["web_orders"]).where("delivery_status = 'commandee'")
    exact = {r.d: r.n for r in ordered.groupBy(F.to_date("event_time").alias("d"))
             .agg(F.count_distinct("order_id").alias("n")).collect()}
    assert live == exact


def test_an_order_counts_once_per_window_when_its_event_repeats_later(spark, work_dir):
    landing, log, ck = f"{work_dir}/in", f"{work_dir}/log", f"{work_dir}/ck"
    land(spark, landing, [event(1, 1, T(2026, 3, 1, 10), "commandee"),
                          event(2, 1, T(2026, 3, 1, 10, 5), "commandee"),
                          event(3, 2, T(2026, 3, 1, 10), "commandee")])
    oo.run_to_log(oo.live_order_counts(oo.read_events(spark, landing, 1)), log, ck)
    assert [r.online_orders for r in oo.read_live_order_counts(spark, log).collect()] == [2]


def test_overdue_orders_join_and_leave_the_list(spark, work_dir):
    landing, table, ck = f"{work_dir}/in", oo.progress_table(f"{work_dir}/table"), f"{work_dir}/ck"

    def overdue(*rows):
        land(spark, landing, list(rows))
        oo.run_to_table(oo.order_progress(oo.read_events(spark, landing, 1)), table, ck)
        return sorted((r.online_order_id, r.due_at, r.delivery_status) for r in oo.overdue_orders(table.read(spark)).collect())

    assert overdue(event(1, 1, T(2026, 3, 1, 10), "commandee"), event(2, 2, T(2026, 3, 8, 10), "commandee")) == []
    # Only another order's event moves the time past the due date of order 1.
    late = overdue(event(3, 3, T(2026, 3, 8, 10, 1), "commandee"), event(3, 3, T(2026, 3, 8, 10, 1), "commandee"))
    assert late == [(1, T(2026, 3, 8, 10), "commandee")]
    # A delivery that is reported late withdraws it, even behind a later event.
    assert overdue(event(5, 1, T(2026, 3, 9), "expediee"), event(4, 1, T(2026, 3, 7), "LIVREE")) == []
