"""Date coverage of the stored calendar, committed with it so that loads can validate dates without a join."""

from __future__ import annotations

from starmart.functions.dates import DateRange, ExtendedDateRange
from starmart.storage.store import Store, Transaction

_CALENDAR_DAYS_KEY = "calendar/days"


def read_calendar(store: Store, default: DateRange) -> ExtendedDateRange:
    """Return the date range of the store's calendar, or ``default`` if it has none yet."""
    range_str, *years = (store.mark(_CALENDAR_DAYS_KEY) or str(default)).split()
    date_range = DateRange.parse(range_str)
    return ExtendedDateRange(date_range.first, date_range.last, tuple(map(int, years)))


def record_calendar(transaction: Transaction, date_range: ExtendedDateRange) -> None:
    """Record that the calendar written by ``transaction`` covers exactly ``date_range``."""
    transaction.mark(
        _CALENDAR_DAYS_KEY, " ".join(map(str, [date_range, *date_range.years]))
    )
