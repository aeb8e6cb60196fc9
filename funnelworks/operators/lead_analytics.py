"""Lead analytics: totals by status, per-status and per-source performance,
and each lead's value (the sum of its product lines).

Periods here are inclusive date ranges on ``created_at``; with a bound
missing every lead counts.  Line totals are summed per lead once (partial
aggregation, then one shuffle on the lead id) and joined to the leads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import SUM_MONEY, money_sum
from ..functions.periods import custom_bounds, data_clock, keep_period, to_datetime, ts_literal
from ..sources.tables import load_tables


def line_totals(lead_products: DataFrame) -> DataFrame:
    return lead_products.groupBy(F.col("lead_id").alias("__lead")).agg(
        F.count(F.lit(1)).alias("product_count"), money_sum("total_price").alias("total_value"))


def lead_values(leads: DataFrame, lead_products: DataFrame) -> DataFrame:
    """Every lead with its number of lines and their summed total (0 and 0
    without lines); lines of missing leads are ignored."""
    return (leads.select("id").join(line_totals(lead_products), F.col("id") == F.col("__lead"), "left")
            .select("id", F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"),
                    F.coalesce("total_value", F.lit(0)).cast(SUM_MONEY).alias("total_value")))


def _valued(leads, lead_products, start, end) -> DataFrame:
    period = custom_bounds(start, end)
    rows = leads if period is None else keep_period(leads, period)
    values = line_totals(lead_products).select("__lead", "total_value")
    return (rows.join(values, F.col("id") == F.col("__lead"), "left")
            .withColumn("value", F.coalesce("total_value", F.lit(0)).cast(SUM_MONEY)))


def _count(status: str | list[str]) -> F.Column:
    statuses = [status] if isinstance(status, str) else status
    return F.count_if(F.col("status").isin(statuses))


def lead_statistics(leads: DataFrame, lead_products: DataFrame, start=None, end=None) -> DataFrame:
    """One row of lead totals by status, days to close and Won value."""
    rows = _valued(leads, lead_products, start, end)
    closing = F.when(F.col("status").isin("Won", "Converted"),
                     F.datediff(F.to_date("updated_at"), F.to_date("created_at")))
    return rows.agg(
        F.count(F.lit(1)).alias("total_leads"),
        _count(["New", "New Lead"]).alias("new_leads"),
        _count("Contacted").alias("contacted"),
        _count("Quotation").alias("quotation"),
        _count("Won").alias("won"),
        _count("Lost").alias("lost"),
        _count("Converted").alias("converted"),
        F.avg(closing).cast("double").alias("avg_conversion_days"),
        money_sum(F.when(F.col("status") == "Won", F.col("value"))).alias("total_revenue"))


def status_performance(leads: DataFrame, lead_products: DataFrame, as_of, start=None, end=None) -> DataFrame:
    """Per status: priority counts, mean age at ``as_of`` and total value."""
    rows = _valued(leads, lead_products, start, end)
    as_of_day = F.to_date(ts_literal(to_datetime(as_of)))
    return rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("priority") == "High").alias("high"),
        F.count_if(F.col("priority") == "Medium").alias("medium"),
        F.count_if(F.col("priority") == "Low").alias("low"),
        F.count_if(F.col("priority") == "Critical").alias("critical"),
        F.avg(F.datediff(as_of_day, F.to_date("created_at"))).cast("double").alias("avg_age_days"),
        money_sum("value").alias("total_value"))


def source_performance(leads: DataFrame, lead_products: DataFrame, start=None, end=None) -> DataFrame:
    """Per lead source exactly as stored: leads, Won, Lost and Won value."""
    rows = _valued(leads, lead_products, start, end)
    return rows.groupBy(F.col("lead_source").alias("category")).agg(
        F.count(F.lit(1)).alias("lead_count"),
        _count("Won").alias("won_count"),
        _count("Lost").alias("lost_count"),
        money_sum(F.when(F.col("status") == "Won", F.col("value"))).alias("total_revenue"))


# --- jobs over stored tables ----------------------------------------------

def run_lead_values(spark, root):
    t = load_tables(spark, root)
    return lead_values(t.leads, t.lead_products)


def run_lead_statistics(spark, root, start=None, end=None):
    t = load_tables(spark, root)
    return lead_statistics(t.leads, t.lead_products, start, end)


def run_status_performance(spark, root, as_of=None, start=None, end=None):
    t = load_tables(spark, root)
    return status_performance(t.leads, t.lead_products, as_of or data_clock(t.leads), start, end)


def run_source_performance(spark, root, start=None, end=None):
    t = load_tables(spark, root)
    return source_performance(t.leads, t.lead_products, start, end)


# --- the same results in DuckDB SQL, for cross-checks ----------------------
# {p} is an inclusive date-range predicate on leads.created_at (or TRUE).

LEAD_VALUES_CTE = """
WITH v AS (SELECT lead_id, count(*) AS n, sum(total_price) AS s FROM lead_products GROUP BY lead_id),
lv AS (SELECT l.*, coalesce(v.n, 0) AS product_count, CAST(coalesce(v.s, 0) AS DECIMAL(22,2)) AS value
       FROM leads l LEFT JOIN v ON v.lead_id = l.id WHERE {p})
"""

LEAD_VALUES_SQL = LEAD_VALUES_CTE + "SELECT id, product_count, value AS total_value FROM lv"

LEAD_STATISTICS_SQL = LEAD_VALUES_CTE + """
SELECT count(*) AS total_leads,
  count(*) FILTER (WHERE status IN ('New', 'New Lead')) AS new_leads,
  count(*) FILTER (WHERE status = 'Contacted') AS contacted,
  count(*) FILTER (WHERE status = 'Quotation') AS quotation,
  count(*) FILTER (WHERE status = 'Won') AS won,
  count(*) FILTER (WHERE status = 'Lost') AS lost,
  count(*) FILTER (WHERE status = 'Converted') AS converted,
  avg(date_diff('day', CAST(created_at AS DATE), CAST(updated_at AS DATE)))
      FILTER (WHERE status IN ('Won', 'Converted')) AS avg_conversion_days,
  CAST(coalesce(sum(value) FILTER (WHERE status = 'Won'), 0) AS DECIMAL(22,2)) AS total_revenue
FROM lv
"""

STATUS_PERFORMANCE_SQL = LEAD_VALUES_CTE + """
SELECT status, count(*) AS count,
  count(*) FILTER (WHERE priority = 'High') AS high,
  count(*) FILTER (WHERE priority = 'Medium') AS medium,
  count(*) FILTER (WHERE priority = 'Low') AS low,
  count(*) FILTER (WHERE priority = 'Critical') AS critical,
  avg(date_diff('day', CAST(created_at AS DATE), CAST({as_of} AS DATE))) AS avg_age_days,
  CAST(coalesce(sum(value), 0) AS DECIMAL(22,2)) AS total_value
FROM lv GROUP BY status
"""

SOURCE_PERFORMANCE_SQL = LEAD_VALUES_CTE + """
SELECT lead_source AS category, count(*) AS lead_count,
  count(*) FILTER (WHERE status = 'Won') AS won_count,
  count(*) FILTER (WHERE status = 'Lost') AS lost_count,
  CAST(coalesce(sum(value) FILTER (WHERE status = 'Won'), 0) AS DECIMAL(22,2)) AS total_revenue
FROM lv GROUP BY lead_source
"""


def lead_analytics_sql(template: str, start=None, end=None,
                       as_of_sql: str = "(SELECT max(created_at) FROM leads)") -> str:
    from ..functions.periods import to_date
    lo, hi = to_date(start), to_date(end)
    p = "TRUE" if lo is None or hi is None else \
        f"CAST(l.created_at AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}'"
    return template.format(p=p, as_of=as_of_sql)
