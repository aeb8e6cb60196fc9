"""Deals followed from lead to finished production, and the order list in pages."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.numbering import number_rows, previous_in_key
from ..sources.tables import load_tables

ACTIVITIES = ("lead", "opportunity", "quotation", "order", "job")


def lead_activities(t) -> DataFrame:
    """lead_id, kind (place in ``ACTIVITIES``), source_id, code and at of
    everything that references lead back to a stored lead."""
    leads = t["leads"].select(F.col("id").alias("lead"), "lead_id", "created_at")
    known = leads.select(F.col("lead").alias("__lead")).distinct()

    def of_lead(table: str, code: str) -> DataFrame:
        return t[table].join(known, F.col("lead_id") == F.col("__lead"), "left_semi").select(
            F.col("lead_id").alias("lead"), "id", F.col(code).alias("code"), F.col("created_at").alias("at"))

    quotations = of_lead("quotations", "quote_id")
    orders = t["sales_orders"].join(quotations.select("lead", F.col("id").alias("__quote")), F.col("quotation_id") == F.col("__quote")).select(
        "lead", "id", F.col("order_id").alias("code"), F.col("created_at").alias("at"))
    jobs = t["production_jobs"].where("status = 'Completed'").join(
        orders.select("lead", F.col("id").alias("__order")), F.col("order_id") == F.col("__order")).select(
        "lead", "id", F.col("job_id").alias("code"), F.col("completed_at").cast("timestamp_ntz").alias("at"))
    rows = [leads.select("lead", F.col("lead").alias("id"), F.col("lead_id").alias("code"), F.col("created_at").alias("at")),
            of_lead("opportunities", "opp_id"), quotations, orders, jobs]
    return reduce(DataFrame.unionByName, (df.withColumn("kind", F.lit(k)) for k, df in enumerate(rows))).where("at IS NOT NULL")


def lead_activity_timeline(t) -> DataFrame:
    """Every lead's activities in order of time, numbered from 1.

    All activities are numbered at once in sorted ranges; a lead's positions
    count from its first number, so a lead with most of the activities is
    spread over many tasks.
    """
    numbered = number_rows(lead_activities(t), ["lead", "at", "kind", "id"], 0, alias="n").checkpoint()
    first = numbered.groupBy(F.col("lead").alias("__lead")).agg(F.min("n").alias("first"))
    placed = previous_in_key(numbered, "lead", "n", "at", "previous_at").join(first, F.col("lead") == F.col("__lead"))
    activity = F.element_at(F.array(*map(F.lit, ACTIVITIES)), F.col("kind") + 1)
    return placed.select(F.col("lead").alias("lead_id"), (F.col("n") - F.col("first") + 1).cast("int").alias("position"),
                         activity.alias("activity"), F.col("id").alias("source_id"), "code", "at", "previous_at")


def order_fulfilment(orders: DataFrame, items: DataFrame, jobs: DataFrame) -> DataFrame:
    """How far production of every order has come.  An order is ready when it
    is open, all its jobs are Completed and they cover the ordered units."""
    ordered = items.groupBy(F.col("order_id").alias("__i")).agg(F.sum("quantity").alias("ordered"))
    done, late = F.col("status").eqNullSafe("Completed"), F.col("status").eqNullSafe("Delayed")
    made = jobs.where("order_id IS NOT NULL").groupBy(F.col("order_id").alias("__j")).agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("quantity").alias("job_units"), F.sum(F.when(done, F.col("quantity"))).alias("completed_units"),
        F.count_if(late).alias("delayed_jobs"), F.count_if(~done).alias("open_jobs"), F.max(F.when(done, F.col("completed_at"))).alias("last_completed_at"))
    rows = orders.join(ordered, F.col("id") == F.col("__i"), "left").join(made, F.col("id") == F.col("__j"), "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("ordered", "jobs", "job_units", "completed_units", "delayed_jobs")}
    ready = (F.coalesce(F.col("status").isin("Pending", "Processing"), F.lit(False)) & (zero["jobs"] > 0)
             & (F.coalesce("open_jobs", F.lit(0)) == 0) & (zero["job_units"] >= zero["ordered"]))
    return rows.select("id", "order_id", "customer_name", "status", zero["ordered"].alias("ordered_units"), *(
        zero[c].alias(c) for c in ("jobs", "job_units", "completed_units", "delayed_jobs")), "last_completed_at", ready.alias("ready"))


NEWEST_FIRST = (("created_at", "desc_nulls_last"), ("id", "desc"))


def _newest_first() -> list:
    return [getattr(F, way)(column) for column, way in NEWEST_FIRST]


def order_pages(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Every page of the order list, newest first, with the last row of the
    page before and its own last row.  ``page_between`` opens a page from them."""
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    numbered = number_rows(orders.select("created_at", "id"), _newest_first(), 0, alias="n")
    page = F.floor((F.col("n") - 1) / limit) + 1
    pages = numbered.groupBy(page.alias("page")).agg(
        F.count(F.lit(1)).alias("orders"), F.max_by(F.struct("created_at", "id"), "n").alias("last")).checkpoint()
    before = pages.select((F.col("page") + 1).alias("__next"), F.col("last").alias("before"))
    return pages.join(before, F.col("page") == F.col("__next"), "left").select(
        "page", "orders", F.col("before.created_at").alias("after_created_at"), F.col("before.id").alias("after_id"),
        F.col("last.created_at").alias("last_created_at"), F.col("last.id").alias("last_id"))


def page_between(orders: DataFrame, after: tuple[dt.datetime | None, int | None], last: tuple[dt.datetime | None, int]) -> DataFrame:
    """The orders after one row of the list up to another, newest first; an
    ``after`` without id means from the start.  The times are compared with the
    stored column alone, so the scan skips all other parts of the table."""
    def not_before(at, row_id):  # the row itself and all that follow it in the list
        if at is None:
            return F.col("created_at").isNull() & (F.col("id") <= row_id)
        return F.col("created_at").isNull() | (F.col("created_at") < F.lit(at)) | ((F.col("created_at") == F.lit(at)) & (F.col("id") <= row_id))

    if last[0] is None:
        rows = orders.where(F.col("created_at").isNotNull() | (F.col("id") >= last[1]))
    else:
        rows = orders.where((F.col("created_at") >= F.lit(last[0])) & ((F.col("created_at") > F.lit(last[0])) | (F.col("id") >= last[1])))
    if after[1] is not None:
        rows = rows.where(not_before(after[0], after[1] - 1))
    return rows.orderBy(*_newest_first())


# --- jobs over stored tables ----------------------------------------------

def run_lead_activity_timeline(spark, root) -> DataFrame:
    return lead_activity_timeline(load_tables(spark, root))


def run_order_fulfilment(spark, root) -> DataFrame:
    t = load_tables(spark, root)
    return order_fulfilment(t.sales_orders, t.order_items, t.production_jobs)


def run_order_pages(spark, root, limit: int = 10) -> DataFrame:
    return order_pages(load_tables(spark, root).sales_orders, limit)


LEAD_ACTIVITY_TIMELINE_SQL = """
WITH q AS (SELECT * FROM quotations WHERE lead_id IN (SELECT id FROM leads)),
o AS (SELECT q.lead_id AS lead, s.* FROM sales_orders s JOIN q ON s.quotation_id = q.id),
a AS (
  SELECT id AS lead, 0 AS k, 'lead' AS activity, id, lead_id AS code, created_at AS t FROM leads
  UNION ALL SELECT lead_id, 1, 'opportunity', id, opp_id, created_at FROM opportunities WHERE lead_id IN (SELECT id FROM leads)
  UNION ALL SELECT lead_id, 2, 'quotation', id, quote_id, created_at FROM q
  UNION ALL SELECT lead, 3, 'order', id, order_id, created_at FROM o
  UNION ALL SELECT o.lead, 4, 'job', j.id, j.job_id, j.completed_at::TIMESTAMP FROM production_jobs j JOIN o ON j.order_id = o.id
            WHERE j.status = 'Completed')
SELECT lead, row_number() OVER w, activity, id, code, t, lag(t) OVER w FROM a WHERE t IS NOT NULL
WINDOW w AS (PARTITION BY lead ORDER BY t, k, id)
"""

ORDER_FULFILMENT_SQL = """
WITH i AS (SELECT order_id, sum(quantity) AS units FROM order_items GROUP BY 1),
j AS (SELECT order_id, count(*) AS jobs, sum(quantity) AS units, sum(quantity) FILTER (status = 'Completed') AS done,
             count(*) FILTER (status = 'Delayed') AS late, count(*) FILTER (status IS DISTINCT FROM 'Completed') AS open,
             max(completed_at) FILTER (status = 'Completed') AS last FROM production_jobs GROUP BY 1)
SELECT o.id, o.order_id, o.customer_name, o.status, coalesce(i.units, 0), coalesce(j.jobs, 0), coalesce(j.units, 0), coalesce(j.done, 0),
       coalesce(j.late, 0), j.last, coalesce(o.status IN ('Pending', 'Processing') AND j.jobs > 0 AND j.open = 0
                                             AND coalesce(j.units, 0) >= coalesce(i.units, 0), false)
FROM sales_orders o LEFT JOIN i ON i.order_id = o.id LEFT JOIN j ON j.order_id = o.id
"""

ORDER_PAGES_SQL = """
WITH n AS (SELECT created_at, id, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) - 1 AS n FROM sales_orders),
p AS (SELECT n // 10 + 1 AS page, count(*) AS orders, max_by({'at': created_at, 'id': id}, n) AS last FROM n GROUP BY 1)
SELECT page, orders, lag(last) OVER (ORDER BY page)['at'], lag(last) OVER (ORDER BY page)['id'], last['at'], last['id'] FROM p
"""
