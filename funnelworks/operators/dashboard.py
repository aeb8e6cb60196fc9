"""Sales dashboard: headline stats, funnels, top categories and newest leads.

Every panel is filtered by the same calendar period (see
``functions.periods.calendar_bounds``).  All panels are lazy one-pass
aggregates; the whole dashboard folds into one nested row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import SUM_MONEY, money_sum, percentage, sql_percentage
from ..functions.rows import side_by_side
from ..functions.periods import (Bounds, calendar_bounds, data_clock, keep_period,
                                 sql_calendar)
from ..sources.tables import load_tables

WON = "Won"


def lead_stats(leads: DataFrame, period: Bounds) -> DataFrame:
    """total_leads, deals_won and win_rate of leads created in the period."""
    return (keep_period(leads, period)
            .agg(F.count(F.lit(1)).alias("total_leads"),
                 F.count_if(F.col("status") == WON).alias("deals_won"))
            .select("total_leads", "deals_won",
                    percentage("deals_won", "total_leads").alias("win_rate")))


def won_lead_revenue(leads: DataFrame, lead_products: DataFrame, period: Bounds) -> DataFrame:
    """Sum of line totals of Won leads created in the period."""
    won = keep_period(leads, period).where(F.col("status") == WON).select(F.col("id").alias("__lead"))
    lines = lead_products.join(won, F.col("lead_id") == F.col("__lead"), "left_semi")
    return lines.agg(money_sum("total_price").alias("total_revenue"))


def won_opportunity_revenue(opportunities: DataFrame, period: Bounds) -> DataFrame:
    """Value of Won opportunities created in the period; stage is ignored."""
    return (keep_period(opportunities, period).where(F.col("status") == WON)
            .agg(money_sum("value").alias("total_revenue")))


def dashboard_stats(leads: DataFrame, lead_products: DataFrame, opportunities: DataFrame,
                    period: Bounds) -> DataFrame:
    """Stats panel. A Won lead and its Won opportunity both count as revenue."""
    stats = lead_stats(leads, period)
    lead_rev = won_lead_revenue(leads, lead_products, period).withColumnRenamed("total_revenue", "__lr")
    opp_rev = won_opportunity_revenue(opportunities, period).withColumnRenamed("total_revenue", "__or")
    return (side_by_side(stats, lead_rev, opp_rev)
            .select(F.col("total_leads").alias("totalLeads"),
                    F.col("deals_won").alias("dealsWon"),
                    (F.col("__lr") + F.col("__or")).cast(SUM_MONEY).alias("totalRevenue"),
                    F.col("win_rate").alias("winRate")))


def _share_funnel(df: DataFrame, column: str) -> DataFrame:
    counts = df.groupBy(F.col(column).alias("stage")).agg(F.count(F.lit(1)).alias("count"))
    # The window spans the handful of grouped values, not the table.
    total = F.sum("count").over(Window.partitionBy())
    return (counts.select("stage", "count", percentage(F.col("count"), total).alias("percentage"))
            .orderBy(F.desc("count"), F.asc_nulls_last("stage")))


def lead_status_funnel(leads: DataFrame, period: Bounds) -> DataFrame:
    """Leads per status with each status's share, largest first."""
    return _share_funnel(keep_period(leads, period), "status")


def opportunity_stage_funnel(opportunities: DataFrame, period: Bounds) -> DataFrame:
    """Opportunities per stage with each stage's share, largest first."""
    return _share_funnel(keep_period(opportunities, period), "stage")


def _sales_per_name(leads: DataFrame, lead_products: DataFrame, period: Bounds) -> DataFrame:
    """Lines of Won leads in the period, summed per product name ignoring case."""
    won = keep_period(leads, period).where(F.col("status") == WON).select(F.col("id").alias("__lead"))
    lines = lead_products.join(won, F.col("lead_id") == F.col("__lead"), "left_semi")
    return (lines.groupBy(F.lower("product_name").alias("__key"))
            .agg(F.min("product_name").alias("category"),
                 F.count_distinct("lead_id").alias("total_orders"),
                 F.sum("quantity").cast("long").alias("units_sold"),
                 money_sum("total_price").alias("revenue")))


CATEGORY_COLUMNS = ["category", "total_orders", "units_sold", "revenue"]


def sales_by_category(leads: DataFrame, lead_products: DataFrame, period: Bounds, k: int = 5) -> DataFrame:
    """Top product names by revenue among lines of Won leads in the period."""
    return (_sales_per_name(leads, lead_products, period).orderBy(F.desc("revenue"), F.asc("__key")).limit(k)
            .select(*CATEGORY_COLUMNS))


RECENT_COLUMNS = ["id", "lead_id", "company_name", "contact_person", "status", "priority",
                  "created_date", "created_at"]


def recent_leads(leads: DataFrame, period: Bounds, k: int = 5) -> DataFrame:
    """The k newest leads of the period (ties by id, newest id first)."""
    return (keep_period(leads, period)
            .orderBy(F.desc("created_at"), F.desc("id")).limit(k)
            .withColumn("created_date", F.date_format("created_at", "yyyy-MM-dd"))
            .select(*RECENT_COLUMNS))


def _as_array(df: DataFrame, keys: list, fields: list[str], alias: str, descending=False) -> DataFrame:
    """Fold a small, already limited panel into one array in a fixed order."""
    item = F.struct(*[k.alias(f"__k{i}") for i, k in enumerate(keys)],
                    F.struct(*fields).alias("row"))
    return df.agg(F.sort_array(F.collect_list(item), asc=not descending).alias("__a")).select(
        F.transform("__a", lambda x: x["row"]).alias(alias))


def _funnel_row(counts: DataFrame, alias: str, *totals: F.Column) -> DataFrame:
    """Counts per stage folded into one row: the funnel as an array, largest
    first, and ``totals`` over all stages."""
    item = F.struct((-F.col("count")).alias("less"), F.col("stage").isNull().alias("unnamed"), "stage")
    folded = counts.agg(F.sort_array(F.collect_list(item)).alias("__a"), F.sum("count").alias("__n"), *totals)
    stages = F.transform("__a", lambda x: F.struct(
        x["stage"].alias("stage"), (-x["less"]).alias("count"), percentage(-x["less"], F.col("__n")).alias("percentage")))
    return folded.withColumn(alias, stages).drop("__a", "__n")


def _category_row(per_name: DataFrame, k: int = 5) -> DataFrame:
    """Revenue of all names and the top names in one row.  The rolled-up total
    sorts before the names, so both come from the same top-k."""
    ranked = (per_name.rollup("__key").agg(
        F.grouping("__key").alias("__all"), F.min("category").alias("category"),
        F.sum("total_orders").alias("total_orders"), F.sum("units_sold").alias("units_sold"),
        money_sum("revenue").alias("revenue"))
        .orderBy(F.desc("__all"), F.desc("revenue"), F.asc("__key")).limit(k + 1))
    item = F.struct((-F.col("revenue")).alias("less"), "__key", F.struct(*CATEGORY_COLUMNS).alias("row"))
    return ranked.agg(
        F.coalesce(F.max(F.when(F.col("__all") == 1, F.col("revenue"))), F.lit(0)).alias("__lr"),
        F.sort_array(F.collect_list(F.when(F.col("__all") == 0, item))).alias("__a")).select(
        "__lr", F.transform("__a", lambda x: x["row"]).alias("salesByCategory"))


def sales_dashboard(leads: DataFrame, lead_products: DataFrame, opportunities: DataFrame,
                    period: Bounds) -> DataFrame:
    """All five panels as one nested row, each array in its panel's order.

    The headline counts are read off the per-status counts that also make the
    funnel, the Won opportunities' value off the per-stage counts, and the Won
    leads' lines give both the revenue and the category panel.
    """
    by_status = keep_period(leads, period).groupBy(F.col("status").alias("stage")).agg(F.count(F.lit(1)).alias("count"))
    pipeline = _funnel_row(
        by_status, "pipeline", F.coalesce(F.sum("count"), F.lit(0)).alias("totalLeads"),
        F.coalesce(F.sum(F.when(F.col("stage") == WON, F.col("count"))), F.lit(0)).alias("dealsWon"))
    by_stage = keep_period(opportunities, period).groupBy("stage").agg(
        F.count(F.lit(1)).alias("count"), money_sum(F.when(F.col("status") == WON, F.col("value"))).alias("won"))
    opp = _funnel_row(by_stage, "opportunityPipeline", money_sum("won").alias("__or"))
    categories = _category_row(_sales_per_name(leads, lead_products, period))
    recent = _as_array(recent_leads(leads, period), [F.col("created_at"), F.col("id")],
                       RECENT_COLUMNS, "recentLeads", descending=True)
    return side_by_side(pipeline, opp, categories, recent).select(
        F.struct("totalLeads", "dealsWon", (F.col("__lr") + F.col("__or")).cast(SUM_MONEY).alias("totalRevenue"),
                 percentage("dealsWon", "totalLeads").alias("winRate")).alias("stats"),
        "recentLeads", "pipeline", "salesByCategory", "opportunityPipeline")


# --- jobs over stored tables ----------------------------------------------

def dashboard_period(spark: SparkSession, root: str, range_: str = "Yearly", as_of=None,
                     start=None, end=None):
    t = load_tables(spark, root)
    if as_of is None and range_ != "Custom":
        as_of = data_clock(t.leads, t.opportunities)
    return t, calendar_bounds(range_, as_of, start, end)


def run_lead_stats(spark: SparkSession, root: str, range_: str = "Yearly", as_of=None,
                   start=None, end=None) -> DataFrame:
    t, p = dashboard_period(spark, root, range_, as_of, start, end)
    return lead_stats(t.leads, p)


def run_won_lead_revenue(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, p = dashboard_period(spark, root, range_, as_of, start, end)
    return won_lead_revenue(t.leads, t.lead_products, p)


def run_won_opportunity_revenue(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, p = dashboard_period(spark, root, range_, as_of, start, end)
    return won_opportunity_revenue(t.opportunities, p)


def run_dashboard_stats(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, p = dashboard_period(spark, root, range_, as_of, start, end)
    return dashboard_stats(t.leads, t.lead_products, t.opportunities, p)


def run_lead_status_funnel(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, p = dashboard_period(spark, root, range_, as_of, start, end)
    return lead_status_funnel(t.leads, p)


def run_opportunity_stage_funnel(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, p = dashboard_period(spark, root, range_, as_of, start, end)
    return opportunity_stage_funnel(t.opportunities, p)


def run_sales_by_category(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, p = dashboard_period(spark, root, range_, as_of, start, end)
    return sales_by_category(t.leads, t.lead_products, p)


def run_recent_leads(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, p = dashboard_period(spark, root, range_, as_of, start, end)
    return recent_leads(t.leads, p)


def run_sales_dashboard(spark, root, range_="Yearly", as_of=None, start=None, end=None):
    t, p = dashboard_period(spark, root, range_, as_of, start, end)
    return sales_dashboard(t.leads, t.lead_products, t.opportunities, p)


# --- the same results in DuckDB SQL, for cross-checks ----------------------
# Placeholders: {leads_p} / {opp_p} are calendar predicates on created_at.

LEAD_STATS_SQL = """
SELECT count(*) AS total_leads,
       count(*) FILTER (WHERE status = 'Won') AS deals_won,
       {win_rate} AS win_rate
FROM leads WHERE {leads_p}
"""

WON_LEAD_REVENUE_SQL = """
SELECT CAST(coalesce(sum(lp.total_price), 0) AS DECIMAL(22,2)) AS total_revenue
FROM lead_products lp
WHERE lp.lead_id IN (SELECT id FROM leads WHERE status = 'Won' AND {leads_p})
"""

WON_OPPORTUNITY_REVENUE_SQL = """
SELECT CAST(coalesce(sum(value), 0) AS DECIMAL(22,2)) AS total_revenue
FROM opportunities WHERE status = 'Won' AND {opp_p}
"""

DASHBOARD_STATS_SQL = """
WITH s AS (SELECT count(*) AS n, count(*) FILTER (WHERE status = 'Won') AS w
           FROM leads WHERE {leads_p}),
     lr AS (SELECT coalesce(sum(total_price), 0) AS v FROM lead_products
            WHERE lead_id IN (SELECT id FROM leads WHERE status = 'Won' AND {leads_p})),
     orr AS (SELECT coalesce(sum(value), 0) AS v FROM opportunities
             WHERE status = 'Won' AND {opp_p})
SELECT s.n AS totalLeads, s.w AS dealsWon,
       CAST(lr.v + orr.v AS DECIMAL(22,2)) AS totalRevenue,
       {win_rate_sw} AS winRate
FROM s, lr, orr
"""

LEAD_STATUS_FUNNEL_SQL = """
WITH c AS (SELECT status AS stage, count(*) AS count FROM leads WHERE {leads_p} GROUP BY status),
     t AS (SELECT sum(count) AS total FROM c)
SELECT stage, count, {share} AS percentage FROM c, t
ORDER BY count DESC, stage NULLS LAST
"""

OPPORTUNITY_STAGE_FUNNEL_SQL = """
WITH c AS (SELECT stage, count(*) AS count FROM opportunities WHERE {opp_p} GROUP BY stage),
     t AS (SELECT sum(count) AS total FROM c)
SELECT stage, count, {share} AS percentage FROM c, t
ORDER BY count DESC, stage NULLS LAST
"""

SALES_BY_CATEGORY_SQL = """
SELECT min(product_name) AS category, count(DISTINCT lead_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(22,2)) AS revenue
FROM lead_products
WHERE lead_id IN (SELECT id FROM leads WHERE status = 'Won' AND {leads_p})
GROUP BY lower(product_name)
ORDER BY revenue DESC, lower(category)
LIMIT 5
"""

RECENT_LEADS_SQL = """
SELECT id, lead_id, company_name, contact_person, status, priority,
       strftime(created_at, '%Y-%m-%d') AS created_date, created_at
FROM leads WHERE {leads_p}
ORDER BY created_at DESC, id DESC LIMIT 5
"""

DASHBOARD_CLOCK_SQL = "(SELECT max(created_at) FROM leads)"


def dashboard_sql(template: str, range_: str = "Yearly", as_of_sql: str = DASHBOARD_CLOCK_SQL,
                  start=None, end=None) -> str:
    """Render one of the SQL texts above for a calendar period."""
    return template.format(
        leads_p=sql_calendar("created_at", range_, as_of_sql, start, end),
        opp_p=sql_calendar("created_at", range_, as_of_sql, start, end),
        win_rate=sql_percentage("count(*) FILTER (WHERE status = 'Won')", "count(*)"),
        win_rate_sw=sql_percentage("s.w", "s.n"),
        share=sql_percentage("count", "total"))

