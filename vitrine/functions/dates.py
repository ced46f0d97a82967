"""Calendar keys and attributes.

Date keys are integers ``yyyyMMdd``; they are computed with integer
arithmetic rather than string formatting so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# French month names, January to December, as the calendar stores them.
MONTH_NAMES_FR = ["Janvier", "Février", "Mars", "Avril", "Mai", "Juin",
                  "Juillet", "Août", "Septembre", "Octobre", "Novembre",
                  "Décembre"]

# French weekday names, Monday (ISO day 1) to Sunday (ISO day 7).
DAY_NAMES_FR = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi",
                "Dimanche"]

# Public holidays observed in every country, as (month, day).
HOLIDAYS = [(1, 1), (5, 1), (12, 25)]

_MICROS_PER_DAY = 86_400_000_000


def date_key(ts: Column) -> Column:
    """Integer yyyyMMdd of a timestamp or date; NULL stays NULL."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def key_to_date(key: Column) -> Column:
    """The date of a yyyyMMdd key."""
    k = key.cast("int")
    return F.make_date((k / 10000).cast("int"), (k / 100).cast("int") % 100, k % 100)


def month_start(day: Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(day.cast("date"), "month")


def week_start(day: Column) -> Column:
    """Monday of the ISO week of a date, so weeks never split at New Year."""
    d = day.cast("date")
    return F.date_sub(d, F.weekday(d))


def month_index(day: Column) -> Column:
    """Months since year 0, for period arithmetic."""
    return F.year(day) * 12 + F.month(day) - 1


def month_name_fr(day: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES_FR]), F.month(day))


def day_name_fr(day: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES_FR]), F.weekday(day) + 1)


def is_holiday(day: Column) -> Column:
    month, dom = F.month(day), F.dayofmonth(day)
    cond = F.lit(False)
    for m, d in HOLIDAYS:
        cond = cond | ((month == m) & (dom == d))
    return cond


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days in (end - start), rounded down; NULL if either is NULL.

    23:00 to 01:00 the next day is 0 days; one hour before start is -1.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    whole = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.try_divide(whole, F.lit(_MICROS_PER_DAY)).cast("int")


def days_between_keys(start_key: Column, end_key: Column) -> Column:
    """Calendar days between two yyyyMMdd keys (31 Jan to 1 Feb is 1)."""
    return F.datediff(key_to_date(end_key), key_to_date(start_key))


def parse_timestamp(text: Column) -> Column:
    """Strict parse: unreadable text fails the job."""
    return text.cast("timestamp_ntz")


def try_parse_timestamp(text: Column) -> Column:
    """Lenient parse: unreadable text becomes NULL."""
    return text.try_cast("timestamp_ntz")


def null_sentinel(value: Column, sentinel: int = -1) -> Column:
    """Integer value where the sentinel (and NULL) become NULL."""
    return F.nullif(F.coalesce(value, F.lit(sentinel)).cast("int"), F.lit(sentinel))
