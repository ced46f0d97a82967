"""Store demand forecast with Spark ML.

One least-squares linear model for all stores predicts a store day's units
sold from the store id (used as a plain number) and the units of the
store's previous sale row.  The lag is a window partitioned by store over
the daily aggregate (one row per store and day, so a store's partition is
bounded by the calendar); the fit accumulates the normal equations on the
executors and solves the small system on the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import dates

MIN_ROWS = 10
FEATURES = ["store_id", "previous_units"]
SPLIT_MULTIPLIER = 7919
SPLIT_BUCKETS = 5


def has_rows(df: DataFrame, n: int = MIN_ROWS) -> bool:
    """True when ``df`` has at least ``n`` rows (reads at most ``n``)."""
    return df.limit(n).count() >= n


def demand_features(store_daily_rows: DataFrame) -> DataFrame:
    """Each store day's units with the units of the store's previous sale
    row (which may be days earlier); each store's first row is dropped."""
    w = Window.partitionBy("store_id").orderBy("sale_date_key")
    return (store_daily_rows
            .select("store_id", "sale_date_key", "units_sold",
                    F.lag("units_sold").over(w).alias("previous_units"))
            .where(F.col("previous_units").isNotNull())
            .select("store_id", "sale_date_key", "previous_units", "units_sold"))


def demand_split(features: DataFrame) -> DataFrame:
    """Flag about one row in five as test data, from the key alone, so the
    split never depends on partitioning or run order."""
    bucket = (F.col("store_id").cast("bigint") * F.lit(SPLIT_MULTIPLIER)
              + F.col("sale_date_key").cast("bigint")) % F.lit(SPLIT_BUCKETS)
    return features.withColumn("is_test", bucket == 0)


def demand_split_by_date(features: DataFrame, first_test_key: int) -> DataFrame:
    """Time-ordered alternative to the key split: store days from
    ``first_test_key`` (yyyyMMdd) on are test rows, so the model never
    trains on days later than those it is tested on."""
    return features.withColumn("is_test", F.col("sale_date_key") >= F.lit(first_test_key))


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df.withColumn("store_id_f", F.col("store_id").cast("double"))
          .withColumn("previous_units", F.col("previous_units").cast("double"))
          .drop("store_id").withColumnRenamed("store_id_f", "store_id"))


def fit_demand_model(train: DataFrame) -> LinearRegressionModel:
    """Ordinary least squares with intercept and no regularisation."""
    lr = LinearRegression(featuresCol="features", labelCol="label", solver="normal",
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                          standardization=False)
    return lr.fit(_assembled(train.withColumn("label", F.col("units_sold").cast("double"))))


def model_row(model: LinearRegressionModel, train: DataFrame) -> DataFrame:
    """Coefficients of ``model`` beside the number of training rows."""
    c = model.coefficients
    return train.agg(F.count(F.lit(1)).alias("train_rows")).select(
        F.lit(float(model.intercept)).alias("intercept"),
        F.lit(float(c[0])).alias("coef_store"),
        F.lit(float(c[1])).alias("coef_previous"), "train_rows")


def predict_demand(model: LinearRegressionModel, rows: DataFrame) -> DataFrame:
    """Score rows; predictions are neither rounded nor clipped."""
    scored = model.transform(_assembled(rows))
    return scored.select(F.col("store_id").cast("bigint").alias("store_id"), "sale_date_key",
                         "units_sold", F.col("prediction").cast("double").alias("prediction"))


def evaluate_demand(predictions: DataFrame, train_rows: int) -> DataFrame:
    """Test-set MSE and R^2 = 1 - SSE/SST (may be negative), one row."""
    err = (F.col("units_sold") - F.col("prediction"))
    stats = predictions.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                            F.var_pop(F.col("units_sold").cast("double")).alias("var"))
    return stats.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("n").alias("test_rows"),
        (F.col("sse") / F.col("n")).alias("mse"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var") * F.col("n"))).alias("r2"))


def fit_store_models(split: DataFrame) -> DataFrame:
    """A line from previous to present units for every store, fitted to its
    training rows by least squares.  All stores are fitted in one aggregation
    of sums; one with under MIN_ROWS training rows, or the same previous
    units in all of them, has no line (NULLs)."""
    x, y = (F.when(~F.col("is_test"), F.col(c)).cast("double") for c in ("previous_units", "units_sold"))
    fitted = (F.count(x) >= MIN_ROWS) & (F.min(x) < F.max(x))
    return split.groupBy("store_id").agg(
        F.count(x).alias("train_rows"), F.count_if("is_test").alias("test_rows"),
        F.when(fitted, F.regr_intercept(y, x)).alias("intercept"), F.when(fitted, F.regr_slope(y, x)).alias("coef_previous"))


def compare_store_models(models: DataFrame, test: DataFrame, shared: DataFrame | None) -> DataFrame:
    """``models`` with the mean squared error of each on its store's test
    rows, and that of the ``shared`` model's predictions."""
    off = lambda guess: F.avg(F.pow(F.col("units_sold") - guess, 2))
    guess = F.col("intercept") + F.col("coef_previous") * F.col("previous_units")
    own = test.join(models, "store_id").groupBy("store_id").agg(off(guess).alias("store_mse"))
    scored = models.join(own, "store_id", "left")
    if shared is None:
        return scored.withColumn("shared_mse", F.lit(None).cast("double"))
    return scored.join(shared.groupBy("store_id").agg(off(F.col("prediction")).alias("shared_mse")), "store_id", "left")


def backtest(features: DataFrame) -> DataFrame:
    """Per calendar year, the model fitted on all earlier years' rows tested
    on that year's, beside a forecast that repeats the previous units.
    Years with fewer than MIN_ROWS earlier rows are left out.

    ``features`` is read for every year, so pass a stored table.
    """
    rows = features.withColumn("test_year", (F.col("sale_date_key") / 10000).cast("int"))
    # A row for each calendar year comes to the driver.
    counts = sorted(rows.groupBy("test_year").count().collect())
    result, train_rows = None, 0
    mse = lambda guess: F.avg(F.pow(F.col("units_sold") - F.col(guess), 2))
    for year, n in counts:
        if train_rows >= MIN_ROWS:
            model = fit_demand_model(rows.where(F.col("test_year") < year))
            test = model.transform(_assembled(rows.where(F.col("test_year") == year)))
            one = test.agg(F.count(F.lit(1)).alias("test_rows"), mse("prediction").alias("model_mse"), mse("previous_units").alias("naive_mse"))
            one = one.select(F.lit(year).alias("test_year"), F.lit(train_rows).cast("bigint").alias("train_rows"), "test_rows", "model_mse", "naive_mse")
            result = one if result is None else result.union(one)
        train_rows += n
    if result is None:
        return features.sparkSession.createDataFrame([], "test_year int, train_rows long, test_rows long, model_mse double, naive_mse double")
    return result


def save_model(model: LinearRegressionModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> LinearRegressionModel:
    return LinearRegressionModel.load(path)


def latest_stock(stock_levels: DataFrame) -> DataFrame:
    """Per store: its last count day and the units on hand of active
    products that day (each product's latest reading of the day)."""
    counts = stock_levels.withColumn("count_date", F.col("taken_at").cast("date"))
    last_day = counts.groupBy("store_id").agg(F.max("count_date").alias("count_date"))
    that_day = counts.join(last_day, ["store_id", "count_date"], "left_semi")
    latest = (that_day.groupBy("store_id", "product_id", "count_date")
              .agg(F.max(F.struct("taken_at", "reading_id", "is_active", "on_hand")).alias("_r")))
    return (latest.groupBy("store_id", "count_date")
            .agg(F.sum(F.when(F.col("_r.is_active"), F.greatest(F.col("_r.on_hand"), F.lit(0)))
                       .otherwise(0)).cast("bigint").alias("stock_units")))


def stock_cover(stock: DataFrame, next_day_predictions: DataFrame) -> DataFrame:
    """Days of stock cover per store: units on hand over predicted daily
    units; NULL when the prediction is not positive or the store has no
    sales to predict from."""
    return (stock.join(next_day_predictions.select(
                "store_id", F.col("prediction").alias("predicted_daily_units")), "store_id", "left")
            .withColumn("cover_days", F.when(F.col("predicted_daily_units") > 0,
                                             F.col("stock_units") / F.col("predicted_daily_units"))))


def next_day_rows(store_daily_rows: DataFrame) -> DataFrame:
    """Per store, a feature row for the day after its last sale row: the
    previous units are the units of that last row."""
    last = (store_daily_rows.groupBy("store_id")
            .agg(F.max(F.struct("sale_date_key", "units_sold")).alias("_l")))
    return last.select("store_id",
                       dates.date_key(F.date_add(dates.key_to_date(F.col("_l.sale_date_key")), 1))
                       .alias("sale_date_key"),
                       F.col("_l.units_sold").alias("previous_units"),
                       F.lit(None).cast("bigint").alias("units_sold"))
