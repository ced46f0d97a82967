"""Declared types of the warehouse tables.

Parquet keeps whatever type a column happens to have, so every table is
conformed to its declaration before it is published: columns in declared
order, cast to the declared type.  Casts that cannot hold a value fail the
job (decimal overflow, for instance) instead of writing a different number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WAREHOUSE_SCHEMAS = {
    "dim_date": "date_key int, full_date date, year int, quarter int, month int, "
                "month_name string, iso_week int, day_name string, is_holiday boolean",
    "dim_product": "product_id bigint, product_name string, barcode string, "
                   "category_name string, brand_name string, list_price decimal(10,2)",
    "dim_store": "store_id bigint, store_name string, address string, city_name string, "
                 "country_name string, country_code string, is_distribution_center boolean",
    "dim_customer": "customer_id bigint, full_name string, email string, city_name string, "
                    "country_name string",
    "fact_store_sales": "sale_line_id bigint, product_id bigint, store_id bigint, "
                        "customer_id bigint, sale_date_key int, quantity int, "
                        "net_amount decimal(12,2), vat_amount decimal(12,2), "
                        "gross_amount decimal(12,2), cost_amount decimal(12,2), "
                        "gross_margin decimal(12,2), payment_method string",
    "fact_supply": "order_line_id bigint, product_id bigint, store_id bigint, "
                   "order_date_key int, receipt_date_key int, quantity_ordered int, "
                   "quantity_received int, unit_cost decimal(10,2), lead_time_days int, "
                   "order_status string",
    "fact_returns": "return_line_id bigint, product_id bigint, store_id bigint, "
                    "customer_id bigint, deposit_date_key int, resolution_date_key int, "
                    "quantity_returned int, repair_cost decimal(10,2), resolution_status string",
    "fact_online_sales": "online_order_id bigint, product_id bigint, delivering_store_id bigint, "
                         "customer_id bigint, order_date_key int, quantity int, "
                         "net_amount decimal(12,2), delivery_fee decimal(10,2), "
                         "delivery_status string",
    "store_daily": "store_id bigint, store_name string, city_name string, country_name string, "
                   "sale_date_key int, sales_count bigint, net_revenue decimal(22,2), "
                   "gross_margin decimal(22,2), units_sold bigint, margin_rate double",
}


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(WAREHOUSE_SCHEMAS[table])


def conform(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the declared columns of ``table``, in order and type.
    A declared column the frame lacks is an error."""
    fields = schema_of(table).fields
    missing = [f.name for f in fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks declared columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
