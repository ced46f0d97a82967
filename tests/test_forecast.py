import pytest
from pyspark.sql import functions as F

from vitrine.plans import forecast


def test_lag_uses_previous_row_not_previous_day(spark):
    daily = spark.createDataFrame([(1, 20260101, 10), (1, 20260102, 20), (1, 20260105, 30)],
                                  "store_id bigint, sale_date_key int, units_sold bigint")
    rows = forecast.demand_features(daily).orderBy("sale_date_key").collect()
    assert [(r.previous_units, r.units_sold) for r in rows] == [(10, 20), (20, 30)]


def test_exact_linear_data_recovers_coefficients(spark, work_dir):
    rows = [(s, 20260100 + d, p, 1 + 2 * s + 3 * p)
            for s in range(1, 6) for d, p in enumerate([4, 9, 1, 7, 3, 8], start=1)]
    train = spark.createDataFrame(rows, "store_id bigint, sale_date_key int, previous_units bigint, "
                                        "units_sold bigint")
    model = forecast.fit_demand_model(train)
    assert model.intercept == pytest.approx(1.0, abs=1e-6)
    assert list(model.coefficients) == pytest.approx([2.0, 3.0], abs=1e-6)
    path = f"{work_dir}/model"
    forecast.save_model(model, path)
    reloaded = forecast.load_model(path)
    a = forecast.predict_demand(model, train).orderBy("store_id", "sale_date_key").collect()
    b = forecast.predict_demand(reloaded, train).orderBy("store_id", "sale_date_key").collect()
    assert a == b
    ev = forecast.evaluate_demand(forecast.predict_demand(model, train), train.count()).first()
    assert ev.mse == pytest.approx(0.0, abs=1e-9) and ev.r2 == pytest.approx(1.0, abs=1e-9)


def test_split_is_key_derived(spark):
    rows = spark.createDataFrame([(1, 20260101, 1, 1), (1, 20260104, 1, 1), (2, 20260101, 1, 1)],
                                 "store_id bigint, sale_date_key int, previous_units bigint, units_sold bigint")
    got = {(r.store_id, r.sale_date_key): r.is_test
           for r in forecast.demand_split(rows.repartition(3)).collect()}
    assert got == {(s, k): (s * 7919 + k) % 5 == 0 for s, k in got}


def test_minimum_rows_guard(spark):
    nine = spark.range(9)
    assert not forecast.has_rows(nine) and forecast.has_rows(spark.range(10))
    assert forecast.has_rows(nine.where(F.col("id") > 100), 0)


def test_date_cutoff_split(spark):
    rows = spark.createDataFrame([(1, 20260101, 1, 1), (1, 20260301, 1, 1)],
                                 "store_id bigint, sale_date_key int, previous_units bigint, units_sold bigint")
    got = {r.sale_date_key: r.is_test for r in forecast.demand_split_by_date(rows, 20260201).collect()}
    assert got == {20260101: False, 20260301: True}


def test_each_store_has_its_own_line(spark):
    # Store 1 sells twice the previous units and one more; store 2 has too few
    # rows for a line and store 3 always the same units before.
    rows = [(1, k, k, 2 * k + 1, k % 5 == 0) for k in range(30)] + [(2, k, k, k, False) for k in range(9)] + [(3, k, 4, k, k == 0) for k in range(20)]
    split = spark.createDataFrame(rows, "store_id long, sale_date_key int, previous_units long, units_sold long, is_test boolean")
    models = forecast.fit_store_models(split)
    got = {r.store_id: r for r in forecast.compare_store_models(models, split.where("is_test"), None).collect()}
    assert (got[1].train_rows, got[1].test_rows) == (24, 6)
    assert abs(got[1].intercept - 1) < 1e-9 and abs(got[1].coef_previous - 2) < 1e-9 and got[1].store_mse < 1e-9
    assert all(got[k][c] is None for k in (2, 3) for c in ("intercept", "coef_previous", "store_mse", "shared_mse"))
