"""Store revenue from two streams, whatever arrives first."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import LINES, RECEIPTS, SCHEMAS
from vitrine.sources.merged import MergedTable
from vitrine.streaming import store_sales as live

# Stores 1, 2 and 4 sell lines 10 and 11, 12 and 13, and 16.  Line 14
# overflows and line 15 has no receipt.
TOTALS = [(1, dt.date(2026, 6, 26), 2, 4, D("300.25")), (2, dt.date(2026, 6, 27), 2, -1, D("-0.25")), (4, dt.date(2026, 7, 2), 1, 2, D("10.00"))]


@pytest.fixture
def till(spark, work_dir):
    """Let rows land, run the stream to its end, and read the totals."""
    def arrive(lines=(), receipts=()):
        for name, rows in (("receipt_lines", lines), ("receipts", receipts)):
            spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{work_dir}/{name}")
        live.run_store_revenue(live.read_files(spark, f"{work_dir}/receipt_lines", live.LINES),
                               live.read_files(spark, f"{work_dir}/receipts", live.RECEIPTS), f"{work_dir}/table", f"{work_dir}/checkpoint")
    arrive.totals = lambda: sorted(map(tuple, live.revenue_table(f"{work_dir}/table").read(spark).collect()))
    return arrive


def test_lines_wait_for_their_receipts(till):
    till(lines=LINES)
    assert till.totals() == []
    till(receipts=RECEIPTS)
    assert till.totals() == TOTALS


def test_receipts_wait_for_their_lines_and_repeats_count_once(till):
    till(receipts=RECEIPTS[:3])
    till(lines=LINES[:3], receipts=RECEIPTS)
    assert till.totals() == TOTALS[:1]
    till(lines=LINES)
    assert till.totals() == TOTALS


def test_a_batch_stored_before_a_stop_is_not_added_again(till, monkeypatch):
    merge = MergedTable.merge

    def stored_then_stopped(*args):
        merge(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as stop:
        stop.setattr(MergedTable, "merge", stored_then_stopped)
        with pytest.raises(StreamingQueryException):
            till(lines=LINES, receipts=RECEIPTS)
    assert till.totals() == TOTALS
    till()
    assert till.totals() == TOTALS
