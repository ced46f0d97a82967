import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from vitrine.functions import dates, money


def test_line_amounts(spark):
    df = spark.createDataFrame([(3, D("100.00"), D("70.00")), (1, D("0.25"), None),
                                (-1, D("0.25"), D("0.10"))],
                               "q int, price decimal(10,2), cost decimal(10,2)")
    net = money.net_amount(F.col("q"), F.col("price"))
    vat = money.vat_amount(net)
    cost = money.cost_amount(F.col("q"), F.col("cost"))
    rows = df.select(net.alias("net"), vat.alias("vat"), (net + vat).alias("gross"),
                     cost.alias("cost"), (net - cost).alias("margin")).collect()
    assert [tuple(r) for r in rows] == [
        (D("300.00"), D("54.00"), D("354.00"), D("210.00"), D("90.00")),
        (D("0.25"), D("0.05"), D("0.30"), None, None),
        (D("-0.25"), D("-0.05"), D("-0.30"), D("-0.10"), D("-0.15")),
    ]


def test_overflow_detection(spark):
    df = spark.createDataFrame([(10000, D("9999999.99")), (1, D("5.00"))], "q int, p decimal(10,2)")
    net = money.net_amount(F.col("q"), F.col("p"))
    rows = df.select(money.fits(net).alias("fits"), money.narrow(net).alias("n")).collect()
    assert [tuple(r) for r in rows] == [(False, None), (True, D("5.00"))]


def test_margin_rates(spark):
    df = spark.createDataFrame([(D("0"), D("0")), (D("-5"), D("0")), (D("5"), D("0")),
                                (D("-20"), D("-100")), (D("30"), D("100")), (None, D("10"))],
                               "m decimal(22,2), n decimal(22,2)")
    rows = df.select(money.margin_rate(F.col("m"), F.col("n")).alias("a"),
                     money.margin_rate_signed(F.col("m"), F.col("n")).alias("b")).collect()
    assert [r.a for r in rows] == [0.0, 0.0, 0.0, 0.0, 30.0, None]
    assert [r.b for r in rows] == [0.0, float("-inf"), float("inf"), 20.0, 30.0, None]


def test_date_keys_and_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 26, 23, 59),)], "ts timestamp_ntz")
    row = df.select(dates.date_key(F.col("ts")).alias("k"),
                    dates.key_to_date(dates.date_key(F.col("ts"))).alias("d")).first()
    assert row.k == 20260626 and row.d == dt.date(2026, 6, 26)


def test_week_start_does_not_split_new_year(spark):
    df = spark.createDataFrame([(dt.date(2011, 1, 1),), (dt.date(2011, 12, 31),)], "d date")
    got = [r.w for r in df.select(dates.week_start(F.col("d")).alias("w")).collect()]
    assert got == [dt.date(2010, 12, 27), dt.date(2011, 12, 26)]


def test_floor_days_between(spark):
    T = dt.datetime
    df = spark.createDataFrame([(T(2026, 1, 1, 23), T(2026, 1, 2, 1)), (T(2026, 1, 5, 10), T(2026, 1, 5, 9)),
                                (T(2026, 1, 8, 10), T(2026, 1, 7, 9)), (T(2026, 1, 1), None),
                                (T(2026, 1, 1), T(2026, 1, 3))],
                               "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(dates.floor_days_between(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [0, -1, -2, None, 2]


def test_sentinel_erases_minus_one_only(spark):
    df = spark.createDataFrame([(-1,), (-2,), (None,), (0,)], "v int")
    got = [r.v for r in df.select(dates.null_sentinel(F.col("v")).alias("v")).collect()]
    assert got == [None, -2, None, 0]


def test_days_between_keys_uses_dates(spark):
    df = spark.createDataFrame([(20260131, 20260201)], "a int, b int")
    assert df.select(dates.days_between_keys(F.col("a"), F.col("b"))).first()[0] == 1


def test_strict_and_lenient_parsing(spark):
    df = spark.createDataFrame([("2026-01-02 03:04:05",), ("inconnu",)], "t string")
    got = [r.p for r in df.select(dates.try_parse_timestamp(F.col("t")).alias("p")).collect()]
    assert got == [dt.datetime(2026, 1, 2, 3, 4, 5), None]
    import pytest
    with pytest.raises(Exception):
        df.select(dates.parse_timestamp(F.col("t"))).collect()
