"""Small operational extracts built inside the tests, including odd rows."""

import datetime as dt
from decimal import Decimal as D

from vitrine.sources.raw import SourceTables

PLACES = [
    (1, "country", "Pays Un", "PU", None), (2, "country", "Pays Deux", "PD", None),
    (10, "city", "Ville A", None, 1), (11, "city", "Ville B", None, 1),
    (20, "city", "Ville C", None, 2), (30, "city", "Ville Orpheline", None, 99),
]
PRODUCT_REFS = [(100, "brand", "Marque X"), (101, "brand", "Marque Y"),
                (200, "category", "Chargeurs"), (201, "category", "Câbles")]
STORES = [(1, "Boutique Centre", "1 rue A", 10), (2, "Boutique Nord", None, 11),
          (3, "Boutique Sud", "3 rue C", 20), (4, "Boutique Perdue", None, 30)]
PRODUCTS = [(1, "Chargeur", "0000000000001", D("10.00"), 100, 200),
            (2, "Câble", None, D("5.00"), 101, 201),
            (3, "Sans marque", "0000000000003", D("7.00"), None, 200),
            (4, "Marque inconnue", "0000000000004", D("8.00"), 555, 201)]
CUSTOMERS = [(1, "Client comptoir", None, None, dt.datetime(2020, 1, 1)),
             (2, "  Awa ", "AWA@EXAMPLE.TEST ", 10, dt.datetime(2020, 1, 2)),
             (3, "MOUSSA", None, 20, dt.datetime(2020, 1, 3)),
             (4, "Sans ville", "x@example.test", 77, dt.datetime(2020, 1, 4))]
T = dt.datetime
RECEIPTS = [
    (1, 1, 2, T(2026, 6, 26, 10, 0), T(2026, 6, 26, 10, 0), "Espèces"),
    (1, 1, 2, T(2026, 6, 26, 10, 0), T(2026, 6, 26, 10, 0), "Espèces"),   # exact copy
    (2, 2, None, T(2026, 6, 27, 23, 30), T(2026, 7, 15, 9, 0), None),
    (3, 3, 3, T(2026, 7, 1, 9, 0), T(2026, 7, 1, 9, 0), "CB"),
    (4, 4, 4, T(2026, 7, 2, 9, 0), T(2026, 7, 2, 9, 0), "Carte bancaire"),
]
LINES = [
    (10, 1, 1, 3, D("100.00"), D("70.00"), T(2026, 6, 27, 1, 0), T(2026, 6, 27, 1, 0)),
    (10, 1, 1, 3, D("100.00"), D("70.00"), T(2026, 6, 27, 1, 0), T(2026, 6, 27, 1, 0)),
    (11, 1, 2, 1, D("0.25"), None, T(2026, 6, 26, 10, 1), T(2026, 6, 26, 10, 1)),
    (12, 2, 1, -1, D("0.25"), D("0.10"), T(2026, 6, 27, 23, 31), T(2026, 6, 27, 23, 31)),
    (13, 2, 3, 0, D("7.00"), D("5.00"), T(2026, 6, 27, 23, 31), T(2026, 6, 27, 23, 31)),
    (14, 3, 4, 10000, D("9999999.99"), D("1.00"), T(2026, 7, 1, 9, 0), T(2026, 7, 1, 9, 0)),
    (15, 99, 1, 1, D("10.00"), D("7.00"), T(2026, 7, 1, 9, 0), T(2026, 7, 1, 9, 0)),
    (16, 4, 2, 2, D("5.00"), D("3.00"), T(2026, 7, 2, 9, 0), T(2026, 7, 2, 9, 0)),
]
ORDERS = [
    (1, 2, 1, "recue", T(2026, 1, 1, 23, 0), T(2026, 1, 2, 1, 0)),
    (2, 3, 1, "partielle", T(2026, 1, 5, 10, 0), T(2026, 1, 5, 9, 0)),
    (3, 2, None, "en_attente", T(2026, 1, 7, 10, 0), None),
    (4, 1, 3, "RECUE", T(2026, 1, 8, 10, 0), T(2026, 1, 7, 9, 0)),
]
PURCHASE_LINES = [
    (1, 1, 1, 10, D("7.00"), 8, T(2026, 1, 1), T(2026, 1, 1)),
    (2, 1, 2, 10, D("3.00"), None, T(2026, 1, 1), T(2026, 1, 1)),
    (2, 1, 2, 10, D("3.00"), None, T(2026, 1, 1), T(2026, 1, 1)),
    (3, 2, 1, 5, D("7.00"), 4, T(2026, 1, 5), T(2026, 1, 5)),
    (4, 3, 1, 5, D("7.00"), None, T(2026, 1, 7), T(2026, 1, 7)),
    (5, 4, 2, 5, D("3.00"), 6, T(2026, 1, 8), T(2026, 1, 8)),
    (6, 42, 2, 5, D("3.00"), 5, T(2026, 1, 8), T(2026, 1, 8)),
]
WEB = [
    (1, 500, T(2026, 3, 1, 23, 0), T(2026, 3, 1, 23, 0, 5), 2, 1, 1, 1, D("20.00"), D("0.00"), "commandee"),
    (2, 500, T(2026, 3, 2, 8, 0), T(2026, 3, 2, 8, 0, 5), 2, 1, 1, 1, D("20.00"), D("0.00"), "expediee"),
    (2, 500, T(2026, 3, 2, 8, 0), T(2026, 3, 2, 8, 0, 5), 2, 1, 1, 1, D("20.00"), D("0.00"), "expediee"),
    (3, 501, T(2026, 3, 2, 9, 0), T(2026, 3, 2, 9, 0, 1), 3, 2, 3, 2, D("10.00"), None, "commandee"),
    (4, 501, T(2026, 3, 2, 9, 0), T(2026, 3, 2, 9, 0, 2), 3, 2, 3, 2, D("10.00"), None, "annulee"),
]
RETURNS = [
    ("SAV-1-2", 10, 1, 1, 2, T(2026, 1, 31, 10, 0), T(2026, 2, 1, 9, 0), 1, D("12.50"), "REPARE", "écran"),
    ("SAV-1-10", None, 2, 2, None, T(2026, 1, 31, 10, 0), None, None, None, "en_cours", None),
    ("SAV-1-10", None, 2, 2, None, T(2026, 1, 31, 10, 0), None, None, None, "en_cours", None),
    ("SAV-0-1", 11, 1, 3, 3, T(2026, 1, 30, 8, 0), T(2026, 2, 10, 8, 0), 2, None, "REMPLACE", None),
]
STOCK = [
    (1, T(2026, 2, 1, 20, 0), 1, 1, 5, 5, True), (2, T(2026, 2, 1, 20, 0), 1, 2, 6, 5, True),
    (3, T(2026, 2, 1, 20, 0), 1, 3, 0, 5, False), (4, T(2026, 2, 1, 19, 0), 1, 2, 0, 5, True),
    (5, T(2026, 2, 1, 20, 0), 2, 1, 3, None, True),
]

SCHEMAS = {
    "places": "place_id bigint, kind string, name string, code string, parent_id bigint",
    "product_refs": "ref_id bigint, kind string, name string",
    "stores": "id bigint, name string, address string, city_id bigint",
    "products": "id bigint, name string, barcode string, list_price decimal(10,2), "
                "brand_id bigint, category_id bigint",
    "customers": "id bigint, name string, email string, city_id bigint, created_at timestamp_ntz",
    "receipts": "id bigint, store_id bigint, customer_id bigint, created_at timestamp_ntz, "
                "updated_at timestamp_ntz, payment_method string",
    "receipt_lines": "id bigint, receipt_id bigint, product_id bigint, quantity int, "
                     "unit_price decimal(10,2), unit_cost decimal(10,2), "
                     "created_at timestamp_ntz, updated_at timestamp_ntz",
    "purchase_orders": "id bigint, store_id bigint, center_id bigint, status string, "
                       "created_at timestamp_ntz, updated_at timestamp_ntz",
    "purchase_lines": "id bigint, order_id bigint, product_id bigint, quantity int, "
                      "unit_cost decimal(10,2), quantity_received int, "
                      "created_at timestamp_ntz, updated_at timestamp_ntz",
    "web_orders": "event_id bigint, order_id bigint, event_time timestamp_ntz, "
                  "received_at timestamp_ntz, customer_id bigint, product_id bigint, "
                  "delivering_store_id bigint, quantity int, net_amount decimal(12,2), "
                  "delivery_fee decimal(10,2), delivery_status string",
    "aftersales_returns": "ticket_code string, sale_line_id bigint, product_id bigint, "
                          "store_id bigint, customer_id bigint, deposited_at timestamp_ntz, "
                          "resolved_at timestamp_ntz, quantity int, repair_cost decimal(10,2), "
                          "status string, note string",
    "stock_levels": "reading_id bigint, taken_at timestamp_ntz, store_id bigint, "
                    "product_id bigint, on_hand int, alert_threshold int, is_active boolean",
}

ROWS = {"places": PLACES, "product_refs": PRODUCT_REFS, "stores": STORES,
        "products": PRODUCTS, "customers": CUSTOMERS, "receipts": RECEIPTS,
        "receipt_lines": LINES, "purchase_orders": ORDERS, "purchase_lines": PURCHASE_LINES,
        "web_orders": WEB, "aftersales_returns": RETURNS, "stock_levels": STOCK}


def small_sources(spark, **overrides) -> SourceTables:
    rows = {**ROWS, **overrides}
    return SourceTables(spark, frames={n: spark.createDataFrame(rows[n], SCHEMAS[n])
                                       for n in SCHEMAS})
