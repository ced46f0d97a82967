"""Role-limited views of the warehouse.

Data is classified in two levels: level 1 (sales volumes, revenue, stock,
lead times, returns, web orders) is visible to every business role;
level 2 (unit purchase cost, total cost, gross margin and margin rates) is
reserved to finance and leadership.  Country managers see only their
country's stores and store managers only their store.  Rows are filtered
before any aggregation.  These views limit what a role is served; they are
not a security boundary against someone who can read the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Level-2 (confidential finance) columns of the warehouse tables.
LEVEL2_COLUMNS = {"unit_cost", "cost_amount", "gross_margin", "margin_rate", "purchase_cost"}


@dataclass(frozen=True)
class Role:
    name: str
    level2: bool                 # may see level-2 columns
    tables: frozenset | None     # tables the role may read; None = all
    scope: str                   # 'all', 'country' or 'store'


# The access matrix of the governance model.
ROLES = {
    "data_scientist": Role("data_scientist", True, None, "all"),
    "analyst": Role("analyst", True, None, "all"),
    "platform_admin": Role("platform_admin", True, None, "all"),
    "ceo": Role("ceo", True, None, "all"),
    "cfo": Role("cfo", True, None, "all"),
    "finance": Role("finance", True, None, "all"),
    "logistics": Role("logistics", False, frozenset({"fact_supply"}), "all"),
    "commercial": Role("commercial", False,
                       frozenset({"fact_store_sales", "fact_returns", "store_daily"}), "all"),
    "marketing": Role("marketing", False,
                      frozenset({"fact_store_sales", "fact_returns", "store_daily"}), "all"),
    "country_manager": Role("country_manager", True, None, "country"),
    "store_manager": Role("store_manager", False, None, "store"),
}


def restrict_columns(df: DataFrame) -> DataFrame:
    """Drop the level-2 columns."""
    return df.select(*[c for c in df.columns if c not in LEVEL2_COLUMNS])


def restrict_to_country(df: DataFrame, dim_store: DataFrame, country_code: str,
                        store_key: str = "store_id") -> DataFrame:
    """Rows of stores whose country code equals ``country_code`` exactly."""
    stores = (dim_store.where(F.col("country_code") == F.lit(country_code))
              .select(F.col("store_id").alias(store_key)))
    return df.join(stores, store_key, "left_semi")


def restrict_to_store(df: DataFrame, store_id: int, store_key: str = "store_id") -> DataFrame:
    return df.where(F.col(store_key) == F.lit(store_id))


def role_view(df: DataFrame, table_name: str, role: str, *, dim_store: DataFrame | None = None,
              country_code: str | None = None, store_id: int | None = None,
              store_key: str = "store_id") -> DataFrame:
    """``df`` as ``role`` may see it.  An unknown role, a table outside the
    role's list or a missing scope raises; it never returns an unfiltered
    result."""
    if role not in ROLES:
        raise PermissionError(f"unknown role {role!r}")
    r = ROLES[role]
    if r.tables is not None and table_name not in r.tables:
        raise PermissionError(f"role {role!r} may not read {table_name!r}")
    if r.scope == "country":
        if country_code is None or dim_store is None:
            raise PermissionError("a country manager view needs a country code")
        df = restrict_to_country(df, dim_store, country_code, store_key)
    elif r.scope == "store":
        if store_id is None:
            raise PermissionError("a store manager view needs a store id")
        df = restrict_to_store(df, store_id, store_key)
    return df if r.level2 else restrict_columns(df)


# Audience of each catalogue indicator: the roles it is published to.
# Roles with full access (analysts, data scientists, leadership, finance)
# see every indicator; row scopes still apply to country and store managers.
_ALL = frozenset(ROLES)
_FULL_ACCESS = frozenset({"data_scientist", "analyst", "platform_admin", "ceo", "cfo", "finance"})
KPI_AUDIENCE = {
    1: _ALL, 2: _ALL, 3: _ALL, 4: _ALL,
    5: frozenset({"country_manager"}),
    6: frozenset(),
    7: frozenset(),
    8: frozenset({"country_manager"}),
    9: frozenset(),
    10: frozenset({"logistics", "store_manager"}),
    11: frozenset({"logistics"}),
    12: frozenset({"logistics"}),
    13: frozenset({"logistics"}),
    14: _ALL,
    15: frozenset({"country_manager"}),
    16: frozenset({"marketing"}),
    17: _ALL,
    18: frozenset({"commercial"}),
    19: frozenset(),
    20: frozenset({"logistics"}),
}


def may_see_kpi(kpi: int, role: str) -> bool:
    """Whether the catalogue opens an indicator to a role."""
    if role not in ROLES:
        raise PermissionError(f"unknown role {role!r}")
    return role in _FULL_ACCESS or role in KPI_AUDIENCE.get(kpi, frozenset())


def own_rows(role: str, dim_store: DataFrame, country_code: str | None = None, store_id: int | None = None):
    """A function that limits a table to the stores of ``role``, given the
    column that names the store.  Roles without a scope see every row."""
    scope = ROLES[role].scope
    if scope == "country":
        if country_code is None:
            raise PermissionError("a country manager needs a country code")
        return lambda df, key="store_id": restrict_to_country(df, dim_store, country_code, key)
    if scope == "store":
        if store_id is None:
            raise PermissionError("a store manager needs a store id")
        return lambda df, key="store_id": restrict_to_store(df, store_id, key)
    return lambda df, key="store_id": df
