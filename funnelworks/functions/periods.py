"""Reporting periods as pushed-down time predicates.

Two families of period exist in the business:

* **calendar** periods (dashboard): from 00:00 of the Monday, first of month,
  quarter or year containing ``as_of`` up to, but excluding, 00:00 of the day
  after ``as_of``;
* **rolling** periods (reports, lists, export): ``created_at`` at or after
  ``as_of`` minus 7, 30, 90 or 365 days, with no upper bound.

``Custom`` is an inclusive range of whole dates in both families.  Bounds are
computed once on the driver and applied as literal comparisons, so Catalyst
pushes them into the Parquet scan as row-group filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLLING_DAYS = {"Weekly": 7, "Monthly": 30, "Quarterly": 90, "Yearly": 365}
CALENDAR_RANGES = ("Weekly", "Monthly", "Quarterly", "Yearly")


@dataclass(frozen=True)
class Bounds:
    """Half-open time range ``[lower, upper)``; ``None`` means unbounded."""

    lower: dt.datetime | None = None
    upper: dt.datetime | None = None

    @property
    def everything(self) -> bool:
        return self.lower is None and self.upper is None


def to_datetime(value) -> dt.datetime | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a date or timestamp: {value!r}")


def to_date(value) -> dt.date | None:
    stamp = to_datetime(value)
    return None if stamp is None else stamp.date()


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def custom_bounds(start, end) -> Bounds | None:
    """Whole days ``start``..``end`` inclusive, or None if a bound is missing."""
    lo, hi = to_date(start), to_date(end)
    if lo is None or hi is None:
        return None
    return Bounds(_midnight(lo), _midnight(hi) + dt.timedelta(days=1))


def calendar_bounds(range_: str | None, as_of=None, start=None, end=None) -> Bounds:
    """Dashboard period; an unknown range or incomplete Custom means all time."""
    if range_ == "Custom":
        return custom_bounds(start, end) or Bounds()
    if range_ not in CALENDAR_RANGES:
        return Bounds()
    day = to_date(as_of)
    if day is None:
        raise ValueError("a calendar period needs as_of")
    if range_ == "Weekly":
        first = day - dt.timedelta(days=day.weekday())
    elif range_ == "Monthly":
        first = day.replace(day=1)
    elif range_ == "Quarterly":
        first = dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)
    else:
        first = dt.date(day.year, 1, 1)
    return Bounds(_midnight(first), _midnight(day) + dt.timedelta(days=1))


def rolling_bounds(range_: str | None, as_of=None, start=None, end=None,
                   otherwise: str = "error") -> Bounds:
    """Report period; ``otherwise`` says what an unknown range means.

    ``error`` raises (report panels), ``all`` keeps every row (list views) and
    ``yearly`` falls back to the last 365 days (CSV export).
    """
    if range_ == "Custom":
        found = custom_bounds(start, end)
        if found is not None:
            return found
    elif range_ in ROLLING_DAYS:
        stamp = to_datetime(as_of)
        if stamp is None:
            raise ValueError("a rolling period needs as_of")
        return Bounds(stamp - dt.timedelta(days=ROLLING_DAYS[range_]), None)
    if otherwise == "all":
        return Bounds()
    if otherwise == "yearly":
        return rolling_bounds("Yearly", as_of)
    raise ValueError(f"unknown report range {range_!r}")


def ts_literal(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def within(column: str | Column, bounds: Bounds) -> Column:
    """Predicate for a period; constant true when unbounded."""
    col = F.col(column) if isinstance(column, str) else column
    cond = F.lit(True)
    if bounds.lower is not None:
        cond = cond & (col >= ts_literal(bounds.lower))
    if bounds.upper is not None:
        cond = cond & (col < ts_literal(bounds.upper))
    return cond


def keep_period(df: DataFrame, bounds: Bounds, column: str = "created_at") -> DataFrame:
    return df if bounds.everything else df.where(within(column, bounds))


# ``as_of`` for tables that hold no rows: any period then selects nothing.
EMPTY_CLOCK = dt.datetime(1970, 1, 1)


def data_clock(*frames: DataFrame, column: str = "created_at") -> dt.datetime:
    """Latest stored time of the first table that has one: the default
    ``as_of`` of a report run (``EMPTY_CLOCK`` when all are empty)."""
    for df in frames:
        found = df.agg(F.max(column)).first()[0]
        if found is not None:
            return found
    return EMPTY_CLOCK


# --- the same periods as DuckDB predicates, for SQL cross-checks ----------

def sql_calendar(column: str, range_: str | None, as_of_sql: str, start=None, end=None) -> str:
    """Calendar period computed inside DuckDB from an ``as_of`` expression."""
    if range_ == "Custom":
        lo, hi = to_date(start), to_date(end)
        if lo is None or hi is None:
            return "TRUE"
        return f"CAST({column} AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}'"
    unit = {"Weekly": "week", "Monthly": "month", "Quarterly": "quarter", "Yearly": "year"}.get(range_)
    if unit is None:
        return "TRUE"
    return (f"({column} >= date_trunc('{unit}', CAST({as_of_sql} AS DATE)) AND "
            f"{column} < CAST({as_of_sql} AS DATE) + INTERVAL 1 DAY)")


def sql_rolling(column: str, range_: str | None, as_of_sql: str, start=None, end=None,
                otherwise: str = "error") -> str:
    if range_ == "Custom":
        lo, hi = to_date(start), to_date(end)
        if lo is not None and hi is not None:
            return f"CAST({column} AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}'"
    elif range_ in ROLLING_DAYS:
        return f"{column} >= {as_of_sql} - INTERVAL {ROLLING_DAYS[range_]} DAY"
    if otherwise == "all":
        return "TRUE"
    if otherwise == "yearly":
        return f"{column} >= {as_of_sql} - INTERVAL 365 DAY"
    raise ValueError(f"unknown report range {range_!r}")
