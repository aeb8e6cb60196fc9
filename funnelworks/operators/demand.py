"""What customers buy: units per product forecast for the coming month, and
products that are bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import data_clock
from ..session import new_output_folder
from ..sources.tables import load_tables

#: Months of orders that a forecast looks back on.
LOOK_BACK = 12
#: Products of one basket that are paired in one task with the rest of the basket.
BASKET_PART = 500


def _days_in(month: Column) -> Column:
    return F.day(F.last_day(month))


def monthly_units(orders: DataFrame, items: DataFrame) -> DataFrame:
    """product (lower-cased), month and units of every month in which it stands on a dated order."""
    dated = orders.where("created_at IS NOT NULL").select(F.col("id").alias("__order"), F.trunc("created_at", "month").alias("month"))
    return (items.join(dated, F.col("order_id") == F.col("__order")).groupBy(F.lower("product_name").alias("product"), "month")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units")))


def forecast_units(monthly: DataFrame, as_of: dt.datetime) -> DataFrame:
    """month, product and forecast_units for the month of ``as_of`` and the
    twelve before it, each from earlier months alone.

    A product sells at its average daily rate of the last twelve months, times
    the growth of all products together: single products are too noisy for a
    trend of their own.
    """
    current = F.trunc(F.lit(as_of.date()), "month")
    # Every row serves the forecasts of the months after it, thirteen at most.
    start = F.greatest(F.add_months("month", 1), F.add_months(current, -12))
    ahead = F.explode(F.when(start <= current, F.sequence(start, current, F.expr("INTERVAL 1 MONTH"))))
    used = monthly.select("product", F.col("month").alias("seen"), "units", ahead.alias("month"))
    recent = F.col("seen") >= F.add_months("month", -LOOK_BACK)
    rates = used.groupBy("month", "product").agg(F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0.0)).alias("sold"))
    # Totals per month are a handful of rows.
    totals = used.where(recent).groupBy("month", "seen").agg(F.sum("units").alias("units"))
    rate, place = F.col("units") / _days_in(F.col("seen")), F.months_between("seen", "month")
    # The line through the monthly rates, read at the forecast month (place 0), against the average rate.
    growth = totals.groupBy("month").agg(
        F.sum(_days_in(F.col("seen"))).alias("days"), (F.regr_intercept(rate, place) / F.avg(rate)).alias("growth")).withColumnRenamed("month", "__month")
    factor = F.greatest(F.lit(0.5), F.least(F.lit(2.0), F.coalesce("growth", F.lit(1.0))))
    units = F.col("sold") / F.col("days") * _days_in(F.col("month")) * factor
    return rates.join(growth, F.col("month") == F.col("__month"), "left").select("month", "product", F.coalesce(units, F.lit(0.0)).alias("forecast_units"))


def forecast_errors(forecasts: DataFrame, monthly: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: the sum of squared errors over the twelve months before that of
    ``as_of``, of the forecast and of repeating the month before."""
    def units(shift: int, name: str) -> DataFrame:
        return monthly.select(F.col("product").alias(f"__{name}"), F.add_months("month", shift).alias(f"__m_{name}"), F.col("units").alias(name))

    rows = forecasts.where(F.col("month") < F.trunc(F.lit(as_of.date()), "month"))
    for shift, name in ((0, "actual"), (1, "before")):
        rows = rows.join(units(shift, name), (F.col("product") == F.col(f"__{name}")) & (F.col("month") == F.col(f"__m_{name}")), "left")
    actual, before = F.coalesce("actual", F.lit(0.0)), F.coalesce("before", F.lit(0.0))
    return rows.agg(F.sum(F.pow(F.col("forecast_units") - actual, 2)).alias("forecast_error"), F.sum(F.pow(before - actual, 2)).alias("simple_error"))


def spelled(names: DataFrame, key: str, column: str = "product_name") -> DataFrame:
    """The least spelling of each name that differs in case only."""
    return names.groupBy(F.lower(column).alias(key)).agg(F.min(column).alias(f"{key}_name"))


def products_bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of products on a common Delivered order, with the orders that
    hold both and each, and the lift over chance.

    Baskets are paired where their lines lie, unless there are large ones.  Then
    all are dealt anew, and a large basket is cut into parts, each of which meets
    the whole basket in a task of its own.
    """
    sold = orders.where("status = 'Delivered'").select(F.col("id").alias("__order"))
    lines = items.join(sold, F.col("order_id") == F.col("__order"), "left_semi").select("order_id", "product_name")
    total, most = lines.groupBy("order_id").count().agg(F.count(F.lit(1)), F.coalesce(F.max("count"), F.lit(0))).first()
    held = lines.select(F.col("order_id").alias("basket"), F.lower("product_name").alias("product")).distinct()
    a, b, same = held.withColumnRenamed("product", "a"), held.withColumnRenamed("product", "b"), ["basket"]
    if most > BASKET_PART:
        parts = held.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / BASKET_PART).alias("parts"))
        a = a.join(parts, "basket").select("basket", F.pmod(F.xxhash64("a"), "parts").alias("part"), "a")
        b = b.join(parts, "basket").select("basket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "b")
        same = ["basket", "part"]
    pairs = a.join(b, same).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    single = held.groupBy("product").agg(F.count(F.lit(1)).alias("n")).join(spelled(lines, "key"), F.col("product") == F.col("key"))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("product").alias(f"__{side}"), F.col("n").alias(f"orders_{side}"), F.col("key_name").alias(f"product_{side}")),
                           F.col(side) == F.col(f"__{side}"))
    lift = F.col("orders_together").cast("double") * F.lit(total) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# --- jobs over stored tables ----------------------------------------------

def run_product_demand_forecast(spark, root, as_of: dt.datetime | None = None) -> DataFrame:
    """Forecast every product's units and write the held-out errors next to the forecasts."""
    t = load_tables(spark, root)
    as_of = as_of or data_clock(t.sales_orders)
    monthly = monthly_units(t.sales_orders, t.order_items).checkpoint()
    folder = new_output_folder(spark, "demand-forecast")
    forecast_units(monthly, as_of).write.parquet(f"{folder}/forecasts")
    forecasts = spark.read.parquet(f"{folder}/forecasts")
    forecast_errors(forecasts, monthly, as_of).write.json(f"{folder}/errors")
    return forecasts.join(spelled(t.order_items, "key"), F.col("product") == F.col("key")).select(
        "month", F.col("key_name").alias("product"), "forecast_units")


def run_products_bought_together(spark, root) -> DataFrame:
    t = load_tables(spark, root)
    return products_bought_together(t.sales_orders, t.order_items)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH lines AS (SELECT i.order_id, i.product_name, lower(i.product_name) AS k FROM order_items i
               WHERE i.order_id IN (SELECT id FROM sales_orders WHERE status = 'Delivered')),
names AS (SELECT k, min(product_name) AS name, count(DISTINCT order_id) AS n FROM lines GROUP BY k),
held AS (SELECT DISTINCT order_id, k FROM lines),
pairs AS (SELECT a.k AS a, b.k AS b, count(*) AS n FROM held a JOIN held b ON a.order_id = b.order_id AND a.k < b.k GROUP BY ALL)
SELECT x.name, y.name, p.n, x.n, y.n, p.n::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (x.n::DOUBLE * y.n)
FROM pairs p JOIN names x ON x.k = p.a JOIN names y ON y.k = p.b
"""
