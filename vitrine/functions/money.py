"""Money arithmetic on exact decimals.

Amounts are computed in wide decimals and only then narrowed to the
warehouse type, so an overflow is detected instead of being wrapped or
raised halfway through a job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Flat VAT rate applied to every store sale line.
VAT_RATE = Decimal("0.18")

MONEY = DecimalType(12, 2)      # stored line amounts
PRICE = DecimalType(10, 2)      # unit prices and costs
TOTAL = DecimalType(22, 2)      # sums of line amounts

_COUNT = DecimalType(10, 0)     # an INT quantity as an exact decimal


def net_amount(quantity: Column, unit_price: Column) -> Column:
    """Quantity times the price actually charged (wide decimal)."""
    return quantity.cast(_COUNT) * unit_price


def vat_amount(net: Column, rate: Decimal | Column = VAT_RATE) -> Column:
    """VAT of a line, rounded to cents, halves away from zero."""
    rate_col = rate if isinstance(rate, Column) else F.lit(rate)
    return F.round(net * rate_col, 2)


def cost_amount(quantity: Column, unit_cost: Column) -> Column:
    """Quantity times the purchase price recorded with the sale."""
    return quantity.cast(_COUNT) * unit_cost


def fits(amount: Column, dtype: DecimalType = MONEY) -> Column:
    """True when ``amount`` fits ``dtype`` (NULL counts as fitting)."""
    bound = F.lit(Decimal(10) ** (dtype.precision - dtype.scale))
    return amount.isNull() | (F.abs(amount) < bound)


def narrow(amount: Column, dtype: DecimalType = MONEY) -> Column:
    """Cast to ``dtype``; a value that does not fit becomes NULL."""
    return amount.try_cast(dtype)


def as_double(amount: Column) -> Column:
    return amount.cast("double")


def margin_rate(margin: Column, net: Column) -> Column:
    """Margin over revenue in percent; 0.0 when revenue is not positive.

    A NULL margin gives NULL.  Both sums are turned into doubles before the
    division.
    """
    return (F.when(margin.isNull(), F.lit(None).cast("double"))
            .when(net > 0, as_double(margin) / as_double(net) * F.lit(100.0))
            .otherwise(F.lit(0.0)))


def margin_rate_signed(margin: Column, net: Column) -> Column:
    """Plain ratio in percent: 0/0 is 0, x/0 is +-infinity, signs divide."""
    m, n = as_double(margin), as_double(net)
    return (F.when(margin.isNull(), F.lit(None).cast("double"))
            .when((n == 0) & (m == 0), F.lit(0.0))
            .when((n == 0) & (m > 0), F.lit(float("inf")))
            .when(n == 0, F.lit(float("-inf")))
            .otherwise(m / n * F.lit(100.0)))


def percent(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator x 100 as a double; NULL on a zero or NULL
    denominator."""
    return F.try_divide(as_double(numerator), as_double(denominator)) * F.lit(100.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL on a zero denominator."""
    return F.try_divide(as_double(numerator), as_double(denominator))
