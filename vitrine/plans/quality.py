"""Warehouse validation: keys, foreign keys, NULL rules, bounds,
quarantine of bad sale lines and reconciliation of the daily aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import money
from vitrine.operators.checks import (duplicate_keys, null_counts, orphan_keys_by_column,
                                      too_long, union_all)
from vitrine.operators.rows import distinct_for_join
from vitrine.plans import facts
from vitrine.plans.warehouse import Warehouse

# First column of each extract that becomes a warehouse primary key.
SOURCE_KEYS = {
    "stores": "id", "products": "id", "customers": "id", "receipts": "id",
    "receipt_lines": "id", "purchase_orders": "id", "purchase_lines": "id",
    "web_orders": "event_id", "aftersales_returns": "ticket_code",
    "stock_levels": "reading_id",
}

# Foreign keys of the facts: (fact, column, dimension, dimension key).
FOREIGN_KEYS = [
    ("fact_store_sales", "product_id", "dim_product", "product_id"),
    ("fact_store_sales", "store_id", "dim_store", "store_id"),
    ("fact_store_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_store_sales", "sale_date_key", "dim_date", "date_key"),
    ("fact_supply", "product_id", "dim_product", "product_id"),
    ("fact_supply", "store_id", "dim_store", "store_id"),
    ("fact_supply", "order_date_key", "dim_date", "date_key"),
    ("fact_supply", "receipt_date_key", "dim_date", "date_key"),
    ("fact_returns", "product_id", "dim_product", "product_id"),
    ("fact_returns", "store_id", "dim_store", "store_id"),
    ("fact_returns", "customer_id", "dim_customer", "customer_id"),
    ("fact_returns", "deposit_date_key", "dim_date", "date_key"),
    ("fact_returns", "resolution_date_key", "dim_date", "date_key"),
    ("fact_online_sales", "product_id", "dim_product", "product_id"),
    ("fact_online_sales", "delivering_store_id", "dim_store", "store_id"),
    ("fact_online_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_online_sales", "order_date_key", "dim_date", "date_key"),
]

# Columns the schema declares NOT NULL, per warehouse table.
REQUIRED_COLUMNS = {
    "dim_date": ["date_key", "full_date", "year", "quarter", "month", "month_name",
                 "iso_week", "day_name"],
    "dim_product": ["product_id", "product_name", "list_price"],
    "dim_store": ["store_id", "store_name", "city_name", "country_name", "country_code"],
    "dim_customer": ["customer_id", "full_name"],
    "fact_store_sales": ["sale_line_id", "product_id", "store_id", "customer_id",
                         "sale_date_key", "quantity", "net_amount", "vat_amount",
                         "gross_amount", "cost_amount", "gross_margin", "payment_method"],
    "fact_supply": ["order_line_id", "product_id", "store_id", "order_date_key",
                    "quantity_ordered", "unit_cost", "order_status"],
    "fact_returns": ["return_line_id", "product_id", "store_id", "customer_id",
                     "deposit_date_key", "quantity_returned", "resolution_status"],
    "fact_online_sales": ["online_order_id", "product_id", "delivering_store_id",
                          "customer_id", "order_date_key", "quantity", "net_amount",
                          "delivery_fee", "delivery_status"],
}

# Declared text lengths, per warehouse table and column.
TEXT_LIMITS = {
    "dim_product": {"product_name": 150, "barcode": 50, "category_name": 200, "brand_name": 100},
    "dim_store": {"store_name": 150, "city_name": 100, "country_name": 100, "country_code": 2},
    "dim_customer": {"full_name": 200, "email": 254, "city_name": 100, "country_name": 100},
    "fact_store_sales": {"payment_method": 20},
    "fact_supply": {"order_status": 20},
}


def check_primary_keys(sources) -> DataFrame:
    """Source keys occurring more than once, per extract."""
    return union_all([duplicate_keys(sources.table(t), k, t) for t, k in SOURCE_KEYS.items()])


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact keys that point to no dimension row; each fact is scanned once."""
    per_fact: dict[str, dict] = {}
    for f, c, d, k in FOREIGN_KEYS:
        per_fact.setdefault(f, {})[c] = (d, tables[d], k)
    return union_all([orphan_keys_by_column(tables[f], f, refs) for f, refs in per_fact.items()])


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Required warehouse columns holding NULLs, with their count."""
    return union_all([null_counts(tables[t], t, cols) for t, cols in REQUIRED_COLUMNS.items()])


def priced_lines(receipt_lines: DataFrame) -> DataFrame:
    """Every distinct raw sale line with its amounts."""
    lines = receipt_lines.dropDuplicates(["id"]).withColumn("sold_at", F.col("created_at"))
    return facts.with_amounts(lines).withColumnRenamed("id", "sale_line_id")


_OVERFLOW_COLUMNS = ["net_amount", "gross_amount", "cost_amount"]


def check_value_bounds(tables: dict[str, DataFrame], priced_lines: DataFrame) -> DataFrame:
    """Text longer than declared and sale-line amounts too large for
    DECIMAL(12,2).  ``priced_lines`` are all distinct sale lines with their
    amounts, whether or not they name a receipt (see ``priced_lines``)."""
    keys = {"dim_product": "product_id", "dim_store": "store_id",
            "dim_customer": "customer_id", "fact_store_sales": "sale_line_id",
            "fact_supply": "order_line_id"}
    text = [too_long(tables[t], t, keys[t], limits) for t, limits in TEXT_LIMITS.items()]
    flagged = F.array_compact(F.array(*[
        F.when(~money.fits(F.col(c)), F.lit(c)) for c in _OVERFLOW_COLUMNS]))
    overflow = (priced_lines.select("sale_line_id", flagged.alias("_cols"))
                .where(F.size("_cols") > 0)
                .select(F.lit("fact_store_sales").alias("table_name"),
                        F.explode("_cols").alias("column_name"),
                        F.col("sale_line_id").alias("key_value"),
                        F.lit("overflow").alias("issue")))
    return union_all(text + [overflow])


def checked_sale_lines(warehouse: Warehouse) -> DataFrame:
    """Every raw sale line once, with its receipt fields, amounts and the
    list of warehouse constraints it breaks (``reasons``).

    Reasons: no_receipt, unknown_product, unknown_store, unknown_customer,
    missing_customer, missing_cost, overflow.  The line is looked up against
    the receipt header and the dimensions with left joins whose other side
    holds one row per key, so each line stays one row.  The sales fact and
    the quarantine are both filters of this one pass over the lines.
    """
    s = warehouse.sources
    products = warehouse.dim_product.select("product_id", F.lit(True).alias("_known_product"))
    stores = warehouse.dim_store.select("store_id", F.lit(True).alias("_known_store"))
    customers = warehouse.dim_customer.select("customer_id", F.lit(True).alias("_known_customer"))
    # Stores and customers are looked up once per receipt: the counter
    # customer's many lines never meet in one shuffle partition.
    headers = (facts.sale_headers(s.receipts).withColumn("has_receipt", F.lit(True))
               .join(stores, "store_id", "left").join(customers, "customer_id", "left"))
    looked_up = (distinct_for_join(s.receipt_lines, "receipt_id", "id").join(headers, "receipt_id", "left")
                 .join(products, "product_id", "left")
                 .withColumn("has_receipt", F.coalesce(F.col("has_receipt"), F.lit(False))))
    priced = facts.with_amounts(looked_up)
    has_receipt = F.col("has_receipt")
    reasons = F.array_compact(F.array(
        F.when(~has_receipt, F.lit("no_receipt")),
        F.when(F.col("_known_product").isNull(), F.lit("unknown_product")),
        F.when(has_receipt & F.col("_known_store").isNull(), F.lit("unknown_store")),
        F.when(has_receipt & F.col("customer_id").isNotNull()
               & F.col("_known_customer").isNull(), F.lit("unknown_customer")),
        F.when(has_receipt & F.col("customer_id").isNull(), F.lit("missing_customer")),
        F.when(F.col("unit_cost").isNull(), F.lit("missing_cost")),
        F.when(~F.col("amounts_fit"), F.lit("overflow")),
    ))
    return priced.withColumn("reasons", reasons).drop(
        "_known_product", "_known_store", "_known_customer")


def fact_from_checked(checked: DataFrame) -> DataFrame:
    """The sales fact from checked lines (lines with a receipt and amounts
    that fit)."""
    return facts.fact_from_priced(
        checked.where("has_receipt").withColumnRenamed("id", "sale_line_id"))


def issues_from_checked(checked: DataFrame, raw_columns: list[str]) -> DataFrame:
    """One row per checked line and reason it breaks, with the raw line."""
    return (checked.where(F.size("reasons") > 0)
            .select(F.col("id").alias("sale_line_id"), F.explode("reasons").alias("reason"),
                    *[c for c in raw_columns if c != "id"]))


def sale_line_issues(warehouse: Warehouse) -> DataFrame:
    """Every raw sale line that breaks a warehouse constraint, once per
    reason, with the full raw line."""
    return issues_from_checked(checked_sale_lines(warehouse),
                               warehouse.sources.receipt_lines.columns)


def reconcile(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Store days whose published measures differ from a recomputation,
    one row per key and measure, NULL-safe, one-sided keys included."""
    keys = ["store_id", "sale_date_key"]
    measures = ["sales_count", "net_revenue", "gross_margin", "units_sold"]
    p = published.select(*keys, *[F.col(m).alias(f"p_{m}") for m in measures],
                         F.lit(True).alias("_p"))
    r = recomputed.select(*keys, *[F.col(m).alias(f"r_{m}") for m in measures],
                          F.lit(True).alias("_r"))
    both = p.join(r, keys, "full")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"p_{m}").eqNullSafe(F.col(f"r_{m}")) | F.col("_p").isNull()
               | F.col("_r").isNull(),
               F.struct(F.lit(m).alias("measure"),
                        F.col(f"p_{m}").cast("string").alias("published"),
                        F.col(f"r_{m}").cast("string").alias("recomputed")))
        for m in measures]))
    return (both.select(*keys, F.explode(diffs).alias("_d"))
            .select(*keys, "_d.measure", "_d.published", "_d.recomputed"))
