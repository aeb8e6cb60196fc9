"""Revenue report: chart series, sources, KPIs, product targets, leaderboard.

Report panels use **rolling** periods over **Delivered** orders (see
``functions.periods.rolling_bounds``): the last 7, 30, 90 or 365 days before
``as_of`` with no upper bound, or an inclusive Custom date range.  Lead
sources and the lead total are all-time.

Customer names match lead companies ignoring case.  Because one company name
can recur over many leads and many orders, orders are summed per name first
and only then joined to leads: the same totals as a many-to-many join without
its row explosion.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import (SUM_MONEY, count_label, lakh_label, money_label, money_sum,
                                 rate_label, scaled_whole)
from ..functions.rows import side_by_side
from ..functions.periods import Bounds, data_clock, keep_period, rolling_bounds, sql_rolling
from ..sources.tables import load_tables
from .enrich import employee_names

DELIVERED = "Delivered"
WEEKDAY_LABELS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def delivered(orders: DataFrame, period: Bounds) -> DataFrame:
    return keep_period(orders, period).where(F.col("status") == DELIVERED)


def revenue_buckets(orders: DataFrame, range_: str, period: Bounds) -> DataFrame:
    """Delivered orders per weekday, month, year or date: its order ``__k``,
    name, val (revenue), orders, and priced (orders with an amount)."""
    def label(labels: list[str]) -> F.Column:
        return F.element_at(F.array(*map(F.lit, labels)), F.col("__k"))

    key, name = {
        "Weekly": (F.dayofweek("created_at"), label(WEEKDAY_LABELS)),
        "Quarterly": (F.month("created_at"), label(MONTH_LABELS)),
        "Yearly": (F.year("created_at"), F.col("__k").cast("string")),
    }.get(range_, (F.to_date("created_at"), F.date_format("__k", "yyyy-MM-dd")))
    return (delivered(orders, period).groupBy(key.alias("__k"))
            .agg(money_sum("total_amount").alias("val"), F.count(F.lit(1)).alias("orders"),
                 F.count("total_amount").alias("priced"))
            .withColumn("name", name))


#: Dates that a Custom series shows.
CUSTOM_DATES = 30


def revenue_series(orders: DataFrame, range_: str, as_of=None, start=None, end=None) -> DataFrame:
    """Delivered revenue bucketed by weekday, date, month or year.

    Weekly buckets by weekday (Sunday first; eight dates can touch seven
    weekdays), Monthly and Custom by date, Quarterly by month number and
    Yearly by calendar year.  Custom keeps only the first 30 dates.
    """
    out = revenue_buckets(orders, range_, rolling_bounds(range_, as_of, start, end)).orderBy("__k")
    return (out.limit(CUSTOM_DATES) if range_ == "Custom" else out).select("name", "val")


def lead_sources(leads: DataFrame) -> DataFrame:
    """All-time leads per source, ignoring case; null sources are named Other
    after grouping, so they stay apart from a literal Other."""
    grouped = leads.groupBy(F.lower("lead_source").alias("__k")).agg(
        F.min("lead_source").alias("__name"), F.count(F.lit(1)).alias("value"))
    return (grouped.select(F.when(F.col("__k").isNull(), F.lit("Other"))
                           .otherwise(F.col("__name")).alias("name"), "value")
            .orderBy(F.desc("value"), F.asc("name")))


def order_kpis(orders: DataFrame, period: Bounds) -> DataFrame:
    """Revenue, order count (null amounts included) and mean order value."""
    return delivered(orders, period).agg(
        money_sum("total_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.avg("total_amount"), F.lit(0)).cast("decimal(16,6)").alias("avg_order_value"))


def total_leads(leads: DataFrame) -> DataFrame:
    return leads.agg(F.count_distinct("id").alias("total_leads"))


def conversion_rate(orders: DataFrame, leads: DataFrame, period: Bounds) -> DataFrame:
    """100 x Delivered orders in the period / all-time leads; 0 with no leads."""
    n_orders = delivered(orders, period).agg(F.count(F.lit(1)).alias("__o"))
    return side_by_side(n_orders, total_leads(leads)).select(
        F.coalesce(F.try_divide(F.col("__o").cast("double") * 100.0,
                                F.col("total_leads").cast("double")), F.lit(0.0))
        .alias("conversion_rate"))


def product_performance(orders: DataFrame, order_items: DataFrame, period: Bounds, k: int = 5) -> DataFrame:
    """Top products by units on Delivered orders, with 1.2x and 1.1x targets."""
    ids = delivered(orders, period).select(F.col("id").alias("__order"))
    lines = order_items.join(ids, F.col("order_id") == F.col("__order"), "left_semi")
    grouped = lines.groupBy(F.lower("product_name").alias("__k")).agg(
        F.min("product_name").alias("name"), F.sum("quantity").cast("long").alias("sold"))
    return (grouped.orderBy(F.desc("sold"), F.asc("__k")).limit(k)
            .select("name", "sold", scaled_whole("sold", "1.2").alias("target"),
                    scaled_whole("sold", "1.1").alias("prod")))


def orders_per_customer(orders: DataFrame, period: Bounds) -> DataFrame:
    """Delivered orders of the period summed per case-folded customer name."""
    return (delivered(orders, period)
            .groupBy(F.lower("customer_name").alias("__ck"))
            .agg(F.count(F.lit(1)).alias("__n"), F.sum("total_amount").alias("__rev")))


def lead_order_matches(leads: DataFrame, orders: DataFrame, period: Bounds) -> DataFrame:
    """Per lead: Delivered orders whose customer is its company, ignoring case."""
    per_name = orders_per_customer(orders, period)
    return (leads.join(per_name, F.lower("company_name") == F.col("__ck"), "left")
            .select("id", "company_name",
                    F.coalesce("__n", F.lit(0)).cast("long").alias("matched_orders"),
                    F.coalesce("__rev", F.lit(0)).cast(SUM_MONEY).alias("matched_revenue")))


def sales_leaderboard(leads: DataFrame, orders: DataFrame, employees: DataFrame, period: Bounds,
                      k: int = 10) -> DataFrame:
    """Lead owners ranked by revenue of orders matching their leads' companies.

    Credits the lead's assignee, not the order's rep; an order counts once
    per matching lead.  ``leads`` counts all-time leads of the owner.
    """
    per_name = orders_per_customer(orders, period)
    grouped = (leads.select("id", "assigned_to", F.lower("company_name").alias("__lk"))
               .join(per_name, F.col("__lk") == F.col("__ck"), "left")
               .groupBy("assigned_to")
               .agg(F.count_distinct("id").alias("leads"), money_sum("__rev").alias("revenue")))
    names = employee_names(employees).select(F.col("id").alias("__eid"), F.col("name").alias("__n"))
    ranked = grouped.orderBy(F.desc("revenue"), F.asc_nulls_last("assigned_to")).limit(k)
    return (ranked.join(names, F.col("assigned_to") == F.col("__eid"), "left")
            .select("assigned_to", F.coalesce("__n", F.lit("Unassigned")).alias("name"),
                    "leads", "revenue")
            .orderBy(F.desc("revenue"), F.asc_nulls_last("assigned_to")))


def export_rows(orders: DataFrame, period: Bounds) -> DataFrame:
    """Delivered orders of the period, newest first, as the export lists them."""
    return (delivered(orders, period)
            .orderBy(F.desc("created_at"), F.desc("id"))
            .select("order_id", "customer_name", "total_amount",
                    F.date_format("created_at", "yyyy-MM-dd").alias("created_date")))


def _kpi_labels() -> list[F.Column]:
    """Labels of total_revenue, total_leads, total_orders and avg_order_value."""
    rate = F.coalesce(F.try_divide(F.col("total_orders").cast("double") * 100.0,
                                   F.col("total_leads").cast("double")), F.lit(0.0))
    return [money_label("total_revenue").alias("rev"), count_label("total_leads").alias("leads"),
            rate_label(rate).alias("conv"), money_label("avg_order_value", crore=False).alias("avg")]


def report_kpi_labels(orders: DataFrame, leads: DataFrame, period: Bounds) -> DataFrame:
    """Display labels of revenue, lead total, conversion and average value."""
    return side_by_side(order_kpis(orders, period), total_leads(leads)).select(*_kpi_labels())


def _ordered_array(df: DataFrame, keys: list, fields: list, alias: str) -> DataFrame:
    item = F.struct(*[k.alias(f"__k{i}") for i, k in enumerate(keys)], F.struct(*fields).alias("row"))
    return df.agg(F.sort_array(F.collect_list(item)).alias("__a")).select(
        F.transform("__a", lambda x: x["row"]).alias(alias))


# 'No Data' row of each report panel: (field, value, type) in field order.
PLACEHOLDERS = {
    "revenue": [("name", "No Data", "string"), ("val", Decimal("0"), "decimal(22,2)")],
    "sources": [("name", "No Data", "string"), ("value", 100, "bigint")],
    "products": [("name", "No Data", "string"), ("sold", 0, "bigint"), ("target", 0, "bigint"),
                 ("prod", 0, "bigint")],
    "leaderboard": [("name", "No Data", "string"), ("leads", 0, "bigint"),
                    ("conversion", "0%", "string"), ("revenue", "₹0", "string")],
}


def _or_placeholder(alias: str) -> F.Column:
    """An empty panel becomes its one 'No Data' row."""
    fields = PLACEHOLDERS[alias]
    row = F.struct(*[F.lit(v).cast(t).alias(k) for k, v, t in fields])
    return F.when(F.size(alias) == 0, F.array(row)).otherwise(F.col(alias)).alias(alias)


def sales_report(orders: DataFrame, order_items: DataFrame, leads: DataFrame, employees: DataFrame,
                 range_: str = "Yearly", as_of=None, start=None, end=None) -> DataFrame:
    """The whole report as one nested row; empty panels get 'No Data' rows.

    The leaderboard shows revenue in lakhs and a conversion of ``0%``, as the
    report has always displayed it.
    """
    period = rolling_bounds(range_, as_of, start, end)
    # One pass over the period's orders gives the series and the KPIs.
    bucket = F.struct("__k", F.struct("name", "val").alias("row"))
    money = revenue_buckets(orders, range_, period).agg(
        F.sort_array(F.collect_list(bucket)).alias("__b"), money_sum("val").alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        F.coalesce(F.try_divide(F.sum("val").cast(SUM_MONEY), F.sum("priced").cast("decimal(14,0)")), F.lit(0))
        .cast("decimal(16,6)").alias("avg_order_value"))
    shown = F.slice("__b", 1, CUSTOM_DATES) if range_ == "Custom" else F.col("__b")
    money = money.withColumn("revenue", F.transform(shown, lambda x: x["row"])).drop("__b")
    sources = _ordered_array(lead_sources(leads), [-F.col("value"), F.col("name")],
                             ["name", "value"], "sources")
    products = _ordered_array(product_performance(orders, order_items, period),
                              [-F.col("sold"), F.lower("name")], ["name", "sold", "target", "prod"],
                              "products")
    board = sales_leaderboard(leads, orders, employees, period).select(
        "assigned_to", "revenue", "name", "leads", F.lit("0%").alias("conversion"),
        lakh_label("revenue").alias("revenue_label"))
    leaderboard = _ordered_array(
        board, [-F.col("revenue"), F.col("assigned_to").isNull(), F.col("assigned_to")],
        ["name", "leads", "conversion", F.col("revenue_label").alias("revenue")], "leaderboard")
    nested = side_by_side(money, total_leads(leads), sources, products, leaderboard).withColumn(
        "kpis", F.struct(*_kpi_labels()))
    return nested.select(_or_placeholder("revenue"), _or_placeholder("sources"), "kpis",
                         _or_placeholder("products"), _or_placeholder("leaderboard"))


# --- jobs over stored tables ----------------------------------------------

def report_period(spark: SparkSession, root: str, range_="Yearly", as_of=None, start=None, end=None,
                  otherwise="error"):
    t = load_tables(spark, root)
    if as_of is None and range_ != "Custom":
        as_of = data_clock(t.sales_orders)
    return t, as_of, rolling_bounds(range_, as_of, start, end, otherwise)


def run_revenue_series(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, as_of, _ = report_period(spark, root, range_, as_of, start, end)
    return revenue_series(t.sales_orders, range_, as_of, start, end)


def run_lead_sources(spark, root):
    return lead_sources(load_tables(spark, root).leads)


def run_order_kpis(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, _, p = report_period(spark, root, range_, as_of, start, end)
    return order_kpis(t.sales_orders, p)


def run_total_leads(spark, root):
    return total_leads(load_tables(spark, root).leads)


def run_conversion_rate(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, _, p = report_period(spark, root, range_, as_of, start, end)
    return conversion_rate(t.sales_orders, t.leads, p)


def run_product_performance(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, _, p = report_period(spark, root, range_, as_of, start, end)
    return product_performance(t.sales_orders, t.order_items, p)


def run_sales_leaderboard(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, _, p = report_period(spark, root, range_, as_of, start, end)
    return sales_leaderboard(t.leads, t.sales_orders, t.employees, p)


def run_lead_order_matches(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, _, p = report_period(spark, root, range_, as_of, start, end)
    return lead_order_matches(t.leads, t.sales_orders, p)


def run_export_rows(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, _, p = report_period(spark, root, range_, as_of, start, end, otherwise="yearly")
    return export_rows(t.sales_orders, p)


def run_report_kpi_labels(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, _, p = report_period(spark, root, range_, as_of, start, end)
    return report_kpi_labels(t.sales_orders, t.leads, p)


def run_sales_report(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, as_of, _ = report_period(spark, root, range_, as_of, start, end)
    return sales_report(t.sales_orders, t.order_items, t.leads, t.employees, range_, as_of, start, end)


# --- the same results in DuckDB SQL, for cross-checks ----------------------
# {p} is a rolling predicate on sales_orders.created_at (column o.created_at
# where the table is aliased o).

REVENUE_WEEKLY_SQL = """
SELECT strftime(created_at, '%a') AS name, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS val
FROM sales_orders WHERE status = 'Delivered' AND {p}
GROUP BY dayofweek(created_at), strftime(created_at, '%a') ORDER BY dayofweek(created_at)
"""

REVENUE_DAILY_SQL = """
SELECT strftime(CAST(created_at AS DATE), '%Y-%m-%d') AS name,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS val
FROM sales_orders WHERE status = 'Delivered' AND {p}
GROUP BY CAST(created_at AS DATE) ORDER BY CAST(created_at AS DATE) {limit}
"""

REVENUE_MONTHLY_SQL = """
SELECT strftime(min(created_at), '%b') AS name, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS val
FROM sales_orders WHERE status = 'Delivered' AND {p}
GROUP BY month(created_at) ORDER BY month(created_at)
"""

REVENUE_YEARLY_SQL = """
SELECT CAST(year(created_at) AS VARCHAR) AS name, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS val
FROM sales_orders WHERE status = 'Delivered' AND {p}
GROUP BY year(created_at) ORDER BY year(created_at)
"""

LEAD_SOURCES_SQL = """
SELECT CASE WHEN k IS NULL THEN 'Other' ELSE name END AS name, value
FROM (SELECT lower(lead_source) AS k, min(lead_source) AS name, count(*) AS value
      FROM leads GROUP BY lower(lead_source))
ORDER BY value DESC, name
"""

ORDER_KPIS_SQL = """
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_revenue,
       count(*) AS total_orders,
       CAST(coalesce(avg(total_amount), 0) AS DECIMAL(16,6)) AS avg_order_value
FROM sales_orders WHERE status = 'Delivered' AND {p}
"""

TOTAL_LEADS_SQL = "SELECT count(DISTINCT id) AS total_leads FROM leads"

CONVERSION_RATE_SQL = """
SELECT CASE WHEN l.n = 0 THEN 0.0 ELSE 100.0 * o.n / l.n END AS conversion_rate
FROM (SELECT count(*) AS n FROM sales_orders WHERE status = 'Delivered' AND {p}) o,
     (SELECT count(DISTINCT id) AS n FROM leads) l
"""

PRODUCT_PERFORMANCE_SQL = """
WITH g AS (
  SELECT lower(oi.product_name) AS k, min(oi.product_name) AS name, CAST(sum(oi.quantity) AS BIGINT) AS sold
  FROM order_items oi
  WHERE oi.order_id IN (SELECT id FROM sales_orders WHERE status = 'Delivered' AND {p})
  GROUP BY lower(oi.product_name))
SELECT name, sold, CAST(round(CAST(sold AS DECIMAL(20,0)) * 1.2, 0) AS BIGINT) AS target,
       CAST(round(CAST(sold AS DECIMAL(20,0)) * 1.1, 0) AS BIGINT) AS prod
FROM g ORDER BY sold DESC, k LIMIT 5
"""

SALES_LEADERBOARD_SQL = """
WITH g AS (
  SELECT l.assigned_to, count(DISTINCT l.id) AS leads, coalesce(sum(o.total_amount), 0) AS revenue
  FROM leads l LEFT JOIN sales_orders o
    ON o.status = 'Delivered' AND {p_o} AND lower(o.customer_name) = lower(l.company_name)
  GROUP BY l.assigned_to),
 e AS (SELECT id, min(name) AS name FROM employees GROUP BY id)
SELECT g.assigned_to, coalesce(e.name, 'Unassigned') AS name, g.leads,
       CAST(g.revenue AS DECIMAL(22,2)) AS revenue
FROM g LEFT JOIN e ON g.assigned_to = e.id
ORDER BY g.revenue DESC, g.assigned_to NULLS LAST LIMIT 10
"""

LEAD_ORDER_MATCHES_SQL = """
SELECT l.id, l.company_name, count(o.id) AS matched_orders,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(22,2)) AS matched_revenue
FROM leads l LEFT JOIN sales_orders o
  ON o.status = 'Delivered' AND {p_o} AND lower(o.customer_name) = lower(l.company_name)
GROUP BY l.id, l.company_name
"""

EXPORT_ROWS_SQL = """
SELECT order_id, customer_name, total_amount, strftime(created_at, '%Y-%m-%d') AS created_date
FROM sales_orders WHERE status = 'Delivered' AND {p}
ORDER BY created_at DESC, id DESC
"""

REPORT_CLOCK_SQL = "(SELECT max(created_at) FROM sales_orders)"


def report_sql(template: str, range_: str = "Yearly", as_of_sql: str = REPORT_CLOCK_SQL,
               start=None, end=None, otherwise: str = "error") -> str:
    """Render one of the SQL texts above for a rolling period."""
    return template.format(
        p=sql_rolling("created_at", range_, as_of_sql, start, end, otherwise),
        p_o=sql_rolling("o.created_at", range_, as_of_sql, start, end, otherwise),
        limit="LIMIT 30" if range_ == "Custom" else "")


def revenue_series_sql(range_: str = "Yearly", as_of_sql: str = REPORT_CLOCK_SQL, start=None, end=None) -> str:
    template = {"Weekly": REVENUE_WEEKLY_SQL, "Quarterly": REVENUE_MONTHLY_SQL,
                "Yearly": REVENUE_YEARLY_SQL}.get(range_, REVENUE_DAILY_SQL)
    return report_sql(template, range_, as_of_sql, start, end)
