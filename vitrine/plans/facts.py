"""Facts: store sales, supply, after-sales returns and online sales.

Extract rows that share an id are copies, so each extract is reduced to one
row per id before it is joined.  Lines and headers leave that step shuffled
and sorted for the join between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import dates, money
from vitrine.operators.rows import dense_sequence_ids, distinct_by_key, distinct_for_join

# Payment method written when the receipt extract has no such column (cash).
DEFAULT_PAYMENT_METHOD = "Espèces"

FACT_STORE_SALES_COLUMNS = [
    "sale_line_id", "product_id", "store_id", "customer_id", "sale_date_key",
    "quantity", "net_amount", "vat_amount", "gross_amount", "cost_amount",
    "gross_margin", "payment_method",
]

_AMOUNTS = ["net_amount", "vat_amount", "gross_amount", "cost_amount", "gross_margin"]


def _payment_method(receipts: DataFrame) -> Column:
    """The receipt's payment method; cash only when the column is missing,
    so NULL values of an existing column stay NULL."""
    if "payment_method" in receipts.columns:
        return F.col("payment_method")
    return F.lit(DEFAULT_PAYMENT_METHOD)


def with_amounts(lines: DataFrame, rate: Column | None = None) -> DataFrame:
    """Add the sale date key, the five amounts in wide decimals and
    ``amounts_fit`` (all of them fit the stored DECIMAL(12,2)) to lines
    that carry quantity, unit_price, unit_cost and the receipt's sold_at."""
    rate = rate if rate is not None else F.lit(money.VAT_RATE).cast("decimal(5,4)")
    net = money.net_amount(F.col("quantity"), F.col("unit_price"))
    vat = money.vat_amount(net, rate)
    cost = money.cost_amount(F.col("quantity"), F.col("unit_cost"))
    priced = lines.withColumns({
        "sale_date_key": dates.date_key(F.col("sold_at")),
        "net_amount": net, "vat_amount": vat, "gross_amount": net + vat,
        "cost_amount": cost, "gross_margin": net - cost})
    fit = F.lit(True)
    for c in _AMOUNTS:
        fit = fit & money.fits(F.col(c))
    return priced.withColumn("amounts_fit", fit)


def sale_headers(receipts: DataFrame) -> DataFrame:
    """One row per receipt with the fields its lines inherit."""
    return distinct_for_join(receipts, "id", "id").select(
        F.col("id").alias("receipt_id"), "store_id", "customer_id",
        F.col("created_at").alias("sold_at"),
        _payment_method(receipts).alias("payment_method"))


def priced_sale_lines(receipt_lines: DataFrame, receipts: DataFrame,
                      vat_rate=money.VAT_RATE, store_vat_rates: DataFrame | None = None) -> DataFrame:
    """Sale lines joined to their receipt, with the five amounts in wide
    decimals and ``amounts_fit`` telling whether all of them fit the stored
    DECIMAL(12,2).  Lines without a receipt are dropped.

    VAT is ``vat_rate`` on every line unless ``store_vat_rates`` (store_id,
    vat_rate) gives a rate for the selling store (see ``store_vat_rates``)."""
    headers = sale_headers(receipts)
    if receipt_lines.isStreaming:
        # In this order, which the state of running streams follows.
        joined = distinct_by_key(receipt_lines.join(headers, "receipt_id"), ["receipt_id", "id"])
    else:
        joined = distinct_for_join(receipt_lines, "receipt_id", "id").join(headers, "receipt_id")
    rate = F.lit(vat_rate).cast("decimal(5,4)")
    if store_vat_rates is not None:
        joined = joined.join(store_vat_rates.select("store_id", F.col("vat_rate").alias("_rate")),
                             "store_id", "left")
        rate = F.coalesce(F.col("_rate").cast("decimal(5,4)"), rate)
    return with_amounts(joined, rate).select(
        F.col("id").alias("sale_line_id"), "receipt_id", "product_id", "store_id", "customer_id",
        "sale_date_key", "quantity", "unit_price", *_AMOUNTS, "payment_method", "sold_at", "amounts_fit")


def fact_from_priced(priced: DataFrame) -> DataFrame:
    """The sales fact from priced lines: lines whose amounts fit, narrowed
    to the stored types."""
    return priced.where("amounts_fit").select(
        *[money.narrow(F.col(c)).alias(c) if c in _AMOUNTS else F.col(c)
          for c in FACT_STORE_SALES_COLUMNS])


def store_vat_rates(dim_store: DataFrame, country_rates: DataFrame) -> DataFrame:
    """VAT rate of each store from a (country_code, vat_rate) table; the
    result has one row per store, so it is bounded by the store list."""
    return dim_store.select("store_id", "country_code").join(country_rates, "country_code")


def build_fact_store_sales(receipt_lines: DataFrame, receipts: DataFrame,
                           vat_rate=money.VAT_RATE,
                           store_vat_rates: DataFrame | None = None) -> DataFrame:
    """One row per sale line with net, VAT, gross, cost and margin amounts,
    the sale date key of its receipt and the payment method.  Lines whose
    amounts do not fit DECIMAL(12,2) are left out (see
    ``overflowing_sale_lines``)."""
    return fact_from_priced(priced_sale_lines(receipt_lines, receipts, vat_rate, store_vat_rates))


def overflowing_sale_lines(receipt_lines: DataFrame, receipts: DataFrame,
                           vat_rate=money.VAT_RATE) -> DataFrame:
    """The sale lines left out of the fact because an amount overflows."""
    return priced_sale_lines(receipt_lines, receipts, vat_rate).where(~F.col("amounts_fit"))


FACT_SUPPLY_COLUMNS = [
    "order_line_id", "product_id", "store_id", "order_date_key", "receipt_date_key",
    "quantity_ordered", "quantity_received", "unit_cost", "lead_time_days", "order_status",
]


def supply_lines(purchase_lines: DataFrame, purchase_orders: DataFrame,
                 parse=None, received_statuses: list[str] | None = None) -> DataFrame:
    """Purchase lines joined to their order, with the order's times parsed
    by ``parse`` (identity for timestamp columns).  Lines without an order
    are dropped; copies count once.

    By default an order's last update counts as its receipt whatever its
    status.  With ``received_statuses`` (compared case-insensitively), the
    receipt date, received quantity and lead time of orders in any other
    status are NULL."""
    parse = parse or (lambda c: c)
    orders = distinct_for_join(purchase_orders, "id", "id").select(
        F.col("id").alias("order_id"), "store_id", "center_id",
        F.col("status").alias("order_status"),
        parse(F.col("created_at")).alias("ordered_at"),
        parse(F.col("updated_at")).alias("received_at"))
    received = (F.col("quantity_received") if "quantity_received" in purchase_lines.columns
                else F.col("quantity"))
    if received_statuses is not None:
        was_received = F.lower(F.col("order_status")).isin([x.lower() for x in received_statuses])
        orders = orders.withColumn("received_at", F.when(was_received, F.col("received_at")))
        received = F.when(was_received, received)
    return distinct_for_join(purchase_lines, "order_id", "id").join(orders, "order_id").select(
        F.col("id").alias("order_line_id"), "product_id", "store_id", "center_id",
        dates.date_key(F.col("ordered_at")).alias("order_date_key"),
        dates.date_key(F.col("received_at")).alias("receipt_date_key"),
        F.col("quantity").alias("quantity_ordered"),
        received.cast("int").alias("quantity_received"),
        "unit_cost",
        dates.floor_days_between(F.col("ordered_at"), F.col("received_at")).alias("lead_time_days"),
        "order_status")


def build_fact_supply(purchase_lines: DataFrame, purchase_orders: DataFrame,
                      lenient: bool = False,
                      received_statuses: list[str] | None = None) -> DataFrame:
    """One row per purchase-order line with order and receipt date keys,
    quantities, unit cost and lead time in whole days (rounded down,
    negatives kept).  The order's last update counts as its receipt.  When
    the line extract has no received-quantity column, everything ordered
    counts as received.

    Order times given as text are parsed strictly (unreadable text fails
    the job) or, with ``lenient``, leniently (unreadable text gives NULL
    dates and lead times)."""
    parse = None
    if dict(purchase_orders.dtypes).get("created_at") == "string":
        parse = dates.try_parse_timestamp if lenient else dates.parse_timestamp
    return supply_lines(purchase_lines, purchase_orders, parse,
                        received_statuses).select(*FACT_SUPPLY_COLUMNS)


FACT_RETURNS_COLUMNS = [
    "return_line_id", "product_id", "store_id", "customer_id", "deposit_date_key",
    "resolution_date_key", "quantity_returned", "repair_cost", "resolution_status",
]


RETURN_COLUMNS = ["product_id", "store_id", "customer_id", "deposit_date_key", "resolution_date_key",
                  "quantity_returned", "repair_cost", "resolution_status"]


def return_tickets(returns: DataFrame) -> DataFrame:
    """One row per after-sales ticket, without numbers.  A missing quantity
    column defaults to 1 per ticket and a missing repair-cost column to
    0.00; with the columns present a NULL quantity counts as 1 and a NULL
    repair cost stays NULL."""
    quantity = (F.coalesce(F.col("quantity"), F.lit(1)) if "quantity" in returns.columns
                else F.lit(1))
    repair = (F.col("repair_cost") if "repair_cost" in returns.columns
              else F.lit(0).cast(money.PRICE))
    return distinct_by_key(returns, ["ticket_code"]).select(
        "ticket_code", "deposited_at", "product_id", "store_id", "customer_id",
        dates.date_key(F.col("deposited_at")).alias("deposit_date_key"),
        dates.date_key(F.col("resolved_at")).alias("resolution_date_key"), quantity.cast("int").alias("quantity_returned"),
        repair.cast(money.PRICE).alias("repair_cost"),
        F.col("status").alias("resolution_status"))


def build_fact_returns(returns: DataFrame) -> DataFrame:
    """The tickets of ``return_tickets``, numbered 1..N by deposit time then
    ticket code."""
    numbered = dense_sequence_ids(return_tickets(returns), ["deposited_at", "ticket_code"], "return_line_id")
    return numbered.select("return_line_id", *RETURN_COLUMNS)


def return_ids(returns: DataFrame) -> DataFrame:
    """Ticket codes with their dense id and deposit date key."""
    tickets = distinct_by_key(returns.select("ticket_code", "deposited_at"), ["ticket_code"])
    numbered = dense_sequence_ids(tickets, ["deposited_at", "ticket_code"], "return_line_id")
    return numbered.select("ticket_code", "return_line_id",
                           dates.date_key(F.col("deposited_at")).alias("deposit_date_key"))


FACT_ONLINE_SALES_COLUMNS = [
    "online_order_id", "product_id", "delivering_store_id", "customer_id",
    "order_date_key", "quantity", "net_amount", "delivery_fee", "delivery_status",
]

_ORDER_FIELDS = ["product_id", "delivering_store_id", "customer_id", "quantity",
                 "net_amount", "delivery_fee", "delivery_status"]


def build_fact_online_sales(web_orders: DataFrame) -> DataFrame:
    """One row per web order in its latest known state, dated by its first
    event; cancelled orders are kept."""
    latest = F.max(F.struct("event_time", "event_id", *_ORDER_FIELDS))
    return (web_orders.groupBy("order_id")
            .agg(latest.alias("_last"), F.min("event_time").alias("_first"))
            .select(F.col("order_id").alias("online_order_id"),
                    F.col("_last.product_id").alias("product_id"),
                    F.col("_last.delivering_store_id").alias("delivering_store_id"),
                    F.col("_last.customer_id").alias("customer_id"),
                    dates.date_key(F.col("_first")).alias("order_date_key"),
                    F.col("_last.quantity").alias("quantity"),
                    F.col("_last.net_amount").alias("net_amount"),
                    F.col("_last.delivery_fee").alias("delivery_fee"),
                    F.col("_last.delivery_status").alias("delivery_status")))
