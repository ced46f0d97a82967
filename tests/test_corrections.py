"""The stored sales fact follows edits and deletions at the source."""

import pytest
from pyspark.sql import functions as F

from tests.builders import small_sources
from vitrine.plans.corrections import StoredSales
from vitrine.plans.facts import build_fact_store_sales
from vitrine.sources.merged import MergedTable


def table(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=str)


@pytest.fixture
def extracts(spark):
    s = small_sources(spark)
    return s.receipt_lines, s.receipts


def test_edits_and_deletions_without_a_new_update_time(spark, work_dir, extracts):
    lines, receipts = extracts
    stored = StoredSales(work_dir, rows_per_bucket=2)
    assert {(r.sale_line_id, r.change) for r in stored.correct(lines, receipts).collect()} == {(i, "added") for i in (10, 11, 12, 13, 16)}
    assert stored.correct(lines, receipts).count() == 0
    # Receipt 2 is gone, receipt 4 loses its customer, line 11 gets a cost,
    # and line 14 fits at last.
    receipts = receipts.where("id != 2").withColumn("customer_id", F.when(F.col("id") != 4, F.col("customer_id")))
    lines = (lines.withColumn("unit_cost", F.when(F.col("id") == 11, F.lit(0.1)).otherwise(F.col("unit_cost")).cast("decimal(10,2)"))
             .withColumn("quantity", F.when(F.col("id") == 14, 1).otherwise(F.col("quantity")).cast("int")))
    changes = {(r.sale_line_id, r.change) for r in stored.correct(lines, receipts).collect()}
    assert changes == {(12, "removed"), (13, "removed"), (16, "changed"), (11, "changed"), (14, "added")}
    assert table(stored.fact.read(spark)) == table(build_fact_store_sales(lines, receipts))


def test_a_stopped_run_leaves_the_fact_readable(spark, work_dir, extracts, monkeypatch):
    lines, receipts = extracts
    StoredSales(work_dir).correct(lines, receipts)
    before = table(StoredSales(work_dir).fact.read(spark))
    today = receipts.where("id != 1")
    switch = MergedTable._switch

    def stops(name):
        def fail(self, *args):
            if self.path.endswith(name):
                raise RuntimeError("stopped")
            switch(self, *args)
        return fail

    for name, expected in (("fact_store_sales", before), ("receipt_digests", table(build_fact_store_sales(lines, today)))):
        with monkeypatch.context() as stop:
            stop.setattr(MergedTable, "_switch", stops(name))
            with pytest.raises(RuntimeError):
                StoredSales(work_dir).correct(lines, today)
        assert table(StoredSales(work_dir).fact.read(spark)) == expected
    StoredSales(work_dir).correct(lines, today)
    assert StoredSales(work_dir).correct(lines, today).count() == 0
