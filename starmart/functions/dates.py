"""Date ranges, date keys and calendar attributes."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# English names in calendar order. Looking them up by index does not depend on the session time zone.
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday"
MONTH_NAMES = "January February March April May June July August September October November December"


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"the range {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Parse a range in the format ``2024-01-01..2024-12-31``."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    def holds(self, date_col: str) -> Column:
        """Return a predicate for whether ``date_col`` is in the range. Null dates yield false, not null."""
        return F.isnotnull(date_col) & F.col(date_col).between(
            day_literal(self.first), day_literal(self.last)
        )


@dataclass(frozen=True)
class ExtendedDateRange(DateRange):
    """A date range plus additional full ``years``, which need not be contiguous with it."""

    years: tuple[int, ...] = ()

    def holds(self, date_col: str) -> Column:
        in_range = super().holds(date_col)
        return (
            in_range | (F.isnotnull(date_col) & F.year(date_col).isin(*self.years))
            if self.years
            else in_range
        )


CALENDAR = DateRange(date(2003, 1, 1), date(2025, 12, 31))


def in_months(date_col: str, month_keys: Iterable[int]) -> Column:
    """Return a predicate matching ``date_col`` to the yyyyMM ``month_keys``, using ranges to allow file skipping."""
    ranges: list[DateRange] = []
    for year, month in sorted({divmod(key, 100) for key in month_keys}):
        first = date(year, month, 1)
        last = date(year, month, monthrange(year, month)[1])
        if ranges and (first - ranges[-1].last).days == 1:
            first = ranges.pop().first
        ranges.append(DateRange(first, last))
    return reduce(
        or_, (date_range.holds(date_col) for date_range in ranges), F.lit(False)
    )


def day_literal(value: date) -> Column:
    """Return a date literal, built from an ISO string to avoid time zone and legacy calendar shifts."""
    return F.expr(f"DATE '{value.isoformat()}'")


def date_id(value: date) -> int:
    """Convert a Python date to its yyyyMMdd integer id."""
    return value.year * 10000 + value.month * 100 + value.day


def month_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key. Keys sort chronologically, but their difference is not a day count."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key_col: str) -> Column:
    """Convert a yyyyMMdd key to a date."""
    return F.expr(
        f"make_date(`{key_col}` div 10000, `{key_col}` div 100 % 100, `{key_col}` % 100)"
    )


def month_from_key(key_col: str) -> Column:
    """Convert a yyyyMM key to the first day of that month."""
    return F.expr(f"make_date(`{key_col}` div 100, `{key_col}` % 100, 1)")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a month index that is contiguous across years, for month arithmetic."""
    return F.year(date_col) * 12 + F.month(date_col)


def day_name(date_col: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return F.element_at(F.split(F.lit(DAY_NAMES), " "), F.dayofweek(date_col))


def month_name(date_col: Column | str) -> Column:
    """Return the full English name of the month."""
    return F.element_at(F.split(F.lit(MONTH_NAMES), " "), F.month(date_col))


def week_number(date_col: Column | str) -> Column:
    """Return the non-ISO week number (1 to 54). Week 1 contains 1 January and weeks start on Sunday."""
    days_since_first_sunday = (
        F.dayofyear(date_col) + F.dayofweek(F.trunc(date_col, "year")) - 2
    )
    return (F.floor(days_since_first_sunday / 7) + 1).cast("int")


def calendar_columns(date_col: str) -> dict[str, Column]:
    """Return the date dimension attributes for ``date_col``. Weeks and weekday numbering start on Sunday."""
    return {
        "date_id": date_key(date_col),
        "full_date": F.col(date_col),
        "day": F.dayofmonth(date_col),
        "month": F.month(date_col),
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "day_of_week": F.dayofweek(date_col),
        "day_name": day_name(date_col),
        "month_name": month_name(date_col),
        "week_of_year": week_number(date_col),
    }


def lead_times(
    order_date: Column | str, ship_date: Column | str, due_date: Column | str
) -> dict[str, Column]:
    """Return the signed number of days from the order date to the ship date and to the due date."""
    return {
        "days_to_ship": F.datediff(ship_date, order_date),
        "days_to_due": F.datediff(due_date, order_date),
    }


def age_on(as_of_date: Column | str, birth_date: Column | str) -> Column:
    """Return the age in full years on ``as_of_date``. A 29 February birthday falls on 1 March in non-leap years."""
    as_of_mmdd, birth_mmdd = (
        F.month(column) * 100 + F.dayofmonth(column)
        for column in (as_of_date, birth_date)
    )
    return (
        F.year(as_of_date) - F.year(birth_date) - (as_of_mmdd < birth_mmdd).cast("int")
    )
