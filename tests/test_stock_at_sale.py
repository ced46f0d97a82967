"""The last stock count before each sale."""

import datetime as dt
import random

from tests.builders import small_sources
from vitrine.operators.asof import latest_before
from vitrine.plans import commerce, facts


def test_latest_readings_match_a_search_for_each_event(spark):
    rng = random.Random(2)
    day = lambda: dt.datetime(2026, 1, 1) + dt.timedelta(days=rng.randrange(200))
    # Half of all events have one key; several readings share a time.
    events = [(i, rng.choice([1, 1, 2, 3, 4]), day()) for i in range(600)]
    readings = [(i, rng.choice([1, 2, 3]), day()) for i in range(80)]
    got = latest_before(spark.createDataFrame(events, "id int, shop int, at timestamp_ntz"),
                        spark.createDataFrame(readings, "id int, shop int, at timestamp_ntz"), ["shop"], "at", "at", "id")
    found = {r.id: r.reading.id if r.reading else None for r in got.collect()}
    expected = {}
    for i, shop, at in events:
        earlier = [(when, n) for n, other, when in readings if other == shop and when <= at]
        expected[i] = max(earlier)[1] if earlier else None
    assert found == expected and len(set(found.values())) > 50


def test_low_stock_when_sold(spark):
    noon = dt.datetime(2026, 6, 26, 9)
    stock = [(1, dt.datetime(2026, 6, 1, 20), 1, 1, 5, 5, True), (2, noon, 1, 2, 0, None, True), (3, noon, 2, 1, 0, 5, False),
             (4, dt.datetime(2026, 6, 28), 2, 3, 0, 5, True)]
    s = small_sources(spark, stock_levels=stock)
    rows = commerce.stock_at_sale(facts.priced_sale_lines(s.receipt_lines, s.receipts), s.stock_levels).collect()
    assert sorted(map(tuple, rows)) == [(10, 1, 5, 25, True), (11, 2, 0, 0, False), (12, 3, 0, 1, False),
                                        (13, None, None, None, None), (16, None, None, None, None)]
