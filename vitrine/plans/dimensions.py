"""Dimensions: calendar, product, store and customer.

The list of places is fixed (countries and cities), so it is broadcast into
the joins.  Brands and categories are broadcast when their extract passes the
size check; products, stores and customers grow with the business and are
joined without hints unless a caller has checked their size.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import dates
from vitrine.operators.joins import BROADCAST_MAX_ROWS, at_most

DEFAULT_CALENDAR = (_dt.date(2011, 1, 1), _dt.date(2027, 12, 31))


def date_series(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; no rows
    when ``start`` is after ``end``."""
    days = max((end - start).days + 1, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def build_dim_date(spark: SparkSession, start: _dt.date = DEFAULT_CALENDAR[0],
                   end: _dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """Calendar dimension keyed by yyyyMMdd, with French month and day
    names, ISO week and the common public holidays."""
    d = F.col("full_date")
    return date_series(spark, start, end).select(
        dates.date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        dates.month_name_fr(d).alias("month_name"),
        F.weekofyear(d).alias("iso_week"),
        dates.day_name_fr(d).alias("day_name"),
        dates.is_holiday(d).alias("is_holiday"),
    )


def _places(places: DataFrame, kind: str) -> DataFrame:
    return places.where(F.col("kind") == kind)


def city_country(places: DataFrame) -> DataFrame:
    """Each city with its country's name and code (cities whose parent is
    not a country are left out).  Places are a fixed list, so the result is
    safe to broadcast."""
    cities = _places(places, "city").select(
        F.col("place_id").alias("city_id"), F.col("name").alias("city_name"),
        F.col("parent_id").alias("country_id"))
    countries = _places(places, "country").select(
        F.col("place_id").alias("country_id"), F.col("name").alias("country_name"),
        F.col("code").alias("country_code"))
    return cities.join(F.broadcast(countries), "country_id")


def distribution_centers(purchase_orders: DataFrame) -> DataFrame:
    """Distinct stores named as distribution centre, with the number of
    distinct purchase orders naming each."""
    return (purchase_orders.where(F.col("center_id").isNotNull())
            .groupBy("center_id")
            .agg(F.count_distinct("id").alias("orders")))


def build_dim_product(products: DataFrame, product_refs: DataFrame) -> DataFrame:
    """Products with brand and category names; products whose brand or
    category is missing or unknown are left out."""
    brands = product_refs.where(F.col("kind") == "brand").select(
        F.col("ref_id").alias("brand_id"), F.col("name").alias("brand_name"))
    categories = product_refs.where(F.col("kind") == "category").select(
        F.col("ref_id").alias("category_id"), F.col("name").alias("category_name"))
    if at_most(product_refs, BROADCAST_MAX_ROWS):
        brands, categories = F.broadcast(brands), F.broadcast(categories)
    return (products
            .join(brands, "brand_id")
            .join(categories, "category_id")
            .select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                    "barcode", "category_name", "brand_name", "list_price"))


def build_dim_store(stores: DataFrame, places: DataFrame,
                    purchase_orders: DataFrame) -> DataFrame:
    """Stores with city, country and the distribution-centre flag.

    The flag is a left join to the distinct centre ids (at most one row per
    centre), never a list collected to the driver.
    """
    centers = (purchase_orders.where(F.col("center_id").isNotNull())
               .select(F.col("center_id").alias("id")).distinct()
               .withColumn("_center", F.lit(True)))
    return (stores
            .join(F.broadcast(city_country(places)), "city_id")
            .join(centers, "id", "left")
            .select(F.col("id").alias("store_id"), F.col("name").alias("store_name"),
                    "address", "city_name", "country_name", "country_code",
                    F.coalesce(F.col("_center"), F.lit(False)).alias("is_distribution_center")))


def build_dim_customer(customers: DataFrame, places: DataFrame) -> DataFrame:
    """Customers with city and country; only identity, e-mail and
    geography are kept.  Customers without a known city are left out."""
    return (customers
            .join(F.broadcast(city_country(places)), "city_id")
            .select(F.col("id").alias("customer_id"), F.col("name").alias("full_name"),
                    "email", "city_name", "country_name"))


def with_calendar(fact: DataFrame, dim_date: DataFrame, key: str, prefix: str,
                  attributes=("full_date", "year", "quarter", "month", "month_name",
                              "iso_week", "day_name", "is_holiday")) -> DataFrame:
    """Attach calendar attributes to one date role of a fact (sale, order,
    receipt, deposit, resolution), prefixed with the role name.  The
    calendar is bounded by its date range and broadcast; a left join keeps
    rows whose optional date is NULL."""
    cal = dim_date.select(F.col("date_key").alias(key),
                          *[F.col(a).alias(f"{prefix}_{a}") for a in attributes])
    return fact.join(F.broadcast(cal), key, "left")
