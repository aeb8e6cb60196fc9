"""Revenue chart buckets: labels, ordering and the rolling window's edges."""

import datetime as dt

import pytest

from builders import frame, money
from funnelworks.operators import reports

AS_OF = dt.datetime(2026, 1, 14, 12, 0)   # a Wednesday


def orders(spark, days_and_amounts, status="Delivered"):
    # Made-up orders, one per (days before as_of, amount).
    return frame(spark, "sales_orders", [
        {"id": i, "order_id": f"ORD-{i:03d}", "customer_name": "c", "status": status,
         "total_amount": None if amount is None else money(amount),
         "created_at": AS_OF - dt.timedelta(days=days)}
        for i, (days, amount) in enumerate(days_and_amounts, start=1)])


def series(df, range_, **kw):
    return [(r.name, float(r.val)) for r in reports.revenue_series(df, range_, AS_OF, **kw).collect()]


def test_weekly_shares_a_weekday_and_starts_on_sunday(spark):
    # 7 days back reaches the previous Wednesday at 12:00: eight dates, seven weekdays.
    df = orders(spark, [(7, 10), (0, 5), (3, 1), (6.5, 2), (8, 99)])
    assert series(df, "Weekly") == [("Sun", 1.0), ("Wed", 15.0), ("Thu", 2.0)]


def test_quarterly_orders_by_month_number_across_new_year(spark):
    df = orders(spark, [(60, 1), (30, 2), (1, 3), (100, 50)])
    assert series(df, "Quarterly") == [("Jan", 3.0), ("Nov", 1.0), ("Dec", 2.0)]


def test_null_amounts_count_as_zero_and_later_rows_stay(spark):
    df = orders(spark, [(1, None), (-3, 7)])
    assert series(df, "Monthly") == [("2026-01-13", 0.0), ("2026-01-17", 7.0)]


def test_custom_keeps_the_first_thirty_dates(spark):
    df = orders(spark, [(d, 1) for d in range(0, 40)])
    got = series(df, "Custom", start="2025-12-01", end="2026-01-31")
    assert len(got) == 30 and got[0][0] == "2025-12-06" and got[-1][0] == "2026-01-04"


def test_yearly_and_undelivered(spark):
    df = orders(spark, [(400, 5), (300, 1), (10, 2)]).unionByName(orders(spark, [(1, 100)], "Pending"))
    assert series(df, "Yearly") == [("2025", 1.0), ("2026", 2.0)]
    with pytest.raises(ValueError):
        series(df, "Daily")
