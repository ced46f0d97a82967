"""The twenty indicators of the KPI catalogue, by number.

Each is computed from a warehouse.  To show a manager an indicator, the
warehouse is first limited to the manager's stores: many indicators name no
store in their result, and a filter on the result could not tell whose rows
went into it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.checks import union_all
from vitrine.plans import governance, kpis
from vitrine.plans.warehouse import Warehouse

INDICATORS: dict[int, tuple[str, Callable[[Warehouse], DataFrame]]] = {
    1: ("kpi_sales_count", lambda w: kpis.sales_count(w.fact_store_sales)),
    2: ("kpi_net_revenue", lambda w: kpis.net_revenue(w.fact_store_sales, w.dim_store)),
    3: ("kpi_units_sold", lambda w: kpis.units_sold(w.fact_store_sales)),
    4: ("kpi_average_basket", lambda w: kpis.average_basket(w.fact_store_sales)),
    5: ("kpi_revenue_growth", lambda w: kpis.revenue_growth(w.fact_store_sales, w.dim_store, 1)),
    6: ("kpi_purchase_cost", lambda w: kpis.purchase_cost(w.fact_store_sales)),
    7: ("kpi_gross_margin", lambda w: kpis.gross_margin(w.fact_store_sales)),
    8: ("kpi_margin_rate", lambda w: kpis.margin_rate_by_category(w.fact_store_sales, w.dim_product)),
    9: ("kpi_vat_collected", lambda w: kpis.vat_collected(w.fact_store_sales, w.dim_store)),
    10: ("kpi_stockout_rate", lambda w: kpis.stockout_rate(w.sources.stock_levels)),
    11: ("kpi_lead_time", lambda w: kpis.lead_time(w.fact_supply)),
    12: ("kpi_internal_orders", lambda w: kpis.internal_orders(w.fact_supply)),
    13: ("kpi_fill_rate", lambda w: kpis.fill_rate(w.fact_supply)),
    14: ("kpi_return_rate", lambda w: kpis.return_rate(w.returns, w.fact_store_sales, w.dim_product).select(
        "brand_name", "month_start", "units_returned", "units_sold", "return_rate")),
    15: ("kpi_repair_cost", lambda w: kpis.repair_cost(w.returns, w.dim_store)),
    16: ("kpi_resolution_days", lambda w: kpis.resolution_days(w.returns)),
    17: ("kpi_online_orders", lambda w: kpis.online_orders(w.fact_online_sales)),
    18: ("kpi_online_revenue", lambda w: kpis.online_revenue(w.fact_online_sales)),
    19: ("kpi_online_share", lambda w: kpis.online_share(w.fact_online_sales, w.fact_store_sales, w.dim_store)),
    20: ("kpi_delivery_cost", lambda w: kpis.delivery_cost(w.fact_online_sales)),
}


def warehouse_of(w: Warehouse, role: str, country_code: str | None = None, store_id: int | None = None) -> Warehouse:
    """``w`` with the facts and stock counts of the role's own stores only."""
    own = governance.own_rows(role, w.dim_store, country_code, store_id)
    scoped = w.replaced(
        dim_store=w.dim_store, dim_product=w.dim_product, fact_store_sales=own(w.fact_store_sales), fact_supply=own(w.fact_supply),
        returns=own(w.returns), fact_online_sales=own(w.fact_online_sales, "delivering_store_id"))
    scoped.sources = w.sources.replaced(stock_levels=own(w.sources.stock_levels))
    return scoped


def indicator_for(w: Warehouse, number: int, role: str, country_code: str | None = None, store_id: int | None = None) -> DataFrame:
    """Indicator ``number`` as ``role`` may see it.  An indicator closed to the
    role, an unknown role or a missing scope is an error."""
    if not governance.may_see_kpi(number, role):
        raise PermissionError(f"KPI {number} is not published to {role!r}")
    found = INDICATORS[number][1](warehouse_of(w, role, country_code, store_id))
    return found if governance.ROLES[role].level2 else governance.restrict_columns(found)


def all_for(w: Warehouse, role: str, country_code: str | None = None, store_id: int | None = None) -> DataFrame:
    """Every indicator open to ``role`` in one table: what it is grouped by
    besides time (``subject``), the day, week or month, and its value."""
    rows = []
    for number in INDICATORS:
        if not governance.may_see_kpi(number, role):
            continue
        found = indicator_for(w, number, role, country_code, store_id)
        period = next(name for name, kind in found.dtypes if kind == "date")
        subject = F.lit("all") if found.columns[0] == period else F.col(found.columns[0]).cast("string")
        rows.append(found.select(F.lit(role).alias("role"), F.lit(number).alias("kpi_number"), subject.alias("subject"),
                                 F.col(period).alias("period_start"), F.col(found.columns[-1]).cast("double").alias("value")))
    return union_all(rows)
