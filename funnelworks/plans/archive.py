"""Moving old, closed deals from the working tables to an archive.

A deal is everything that references connect: a lead, its opportunities,
quotations and orders, and the production jobs of these.  It moves as a whole
or not at all, so no reference ever leads from one side to the other.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.id_sets import IdSet, id_set, marked
from ..functions.periods import data_clock
from ..operators.components import connected_components
from ..session import new_output_folder
from ..sources.schemas import SPECS
from ..sources.tables import load_tables
from .jobs import write_outputs

#: The tables that make up a deal, with the statuses that close a row.
CLOSED = {"leads": ("Won", "Lost"), "opportunities": ("Won", "Lost"), "quotations": ("Accepted", "Rejected"),
          "sales_orders": ("Delivered", "Cancelled"), "production_jobs": ("Completed",)}

#: Lines go with the row that they name.
LINES = {"lead_products": ("leads", "lead_id"), "quotation_items": ("quotations", "quotation_id"), "order_items": ("sales_orders", "order_id")}

KEPT_DAYS = 365


def _node(table: str, column: str) -> Column:
    """One number for a row of any of the tables."""
    return F.col(column) * len(CLOSED) + list(CLOSED).index(table)


def _links(t, stored: dict[str, IdSet]) -> DataFrame:
    """src and dst: every reference between rows of a deal whose target exists,
    but for those of production jobs, which share the deal of their order."""
    return reduce(DataFrame.unionByName, (
        marked(t[name], column, stored[parent], "__there").where("__there")
        .select(_node(name, "id").alias("src"), _node(parent, column).alias("dst"))
        for name in CLOSED if name != "production_jobs" for column, parent in SPECS[name].references if parent in CLOSED))


def _placed(t, name: str, stored: dict[str, IdSet]) -> DataFrame:
    """A table with ``node``, by which its rows find their deal.  Nothing refers
    to a production job and it names one order at most, so it has the order's."""
    if name != "production_jobs":
        return t[name].withColumn("node", _node(name, "id"))
    return marked(t[name], "order_id", stored["sales_orders"], "__there").withColumn(
        "node", F.when(F.col("__there"), _node("sales_orders", "order_id")).otherwise(_node(name, "id")))


def closed_deals(t, as_of: dt.datetime) -> DataFrame:
    """table_name, id, deal_rows (rows of the deal, lines not counted) and
    archived, for every row: true if all rows of its deal are closed and none
    was created or changed in the last ``KEPT_DAYS`` days."""
    limit = F.lit(as_of - dt.timedelta(days=KEPT_DAYS)).cast("timestamp_ntz")
    stored = {name: id_set(t[name].select("id")) for name in CLOSED if name != "production_jobs"}
    rows = reduce(DataFrame.unionByName, (
        _placed(t, name, stored).select(F.lit(name).alias("table_name"), "id", "node", F.coalesce(
            F.col("status").isin(*closed), F.lit(False)).alias("closed"), F.coalesce(
            F.greatest("created_at", "updated_at") >= limit, F.lit(False)).alias("recent"))
        for name, closed in CLOSED.items()))
    labels = connected_components(_links(t, stored)).select(F.col("node").alias("__node"), "label")
    placed = rows.join(labels, F.col("node") == F.col("__node"), "left").withColumn("deal", F.coalesce("label", "node"))
    deals = placed.groupBy(F.col("deal").alias("__deal")).agg(
        F.count(F.lit(1)).alias("deal_rows"), F.bool_and(F.col("closed") & ~F.col("recent")).alias("archived"))
    return placed.join(deals, F.col("deal") == F.col("__deal")).select("table_name", "id", "deal_rows", "archived")


def archive_closed_deals(t, as_of: dt.datetime) -> dict[str, DataFrame]:
    """``deals`` as ``closed_deals`` lists them, and each table in two parts,
    ``working/<table>`` and ``archive/<table>``, which together hold its rows."""
    out = {"deals": closed_deals(t, as_of).checkpoint()}
    moved = {name: id_set(out["deals"].where((F.col("table_name") == name) & F.col("archived")).select("id")) for name in CLOSED}
    for name, (parent, key) in ({n: (n, "id") for n in CLOSED} | LINES).items():
        rows = marked(t[name], key, moved[parent], "__moved")
        for part, test in (("working", "NOT __moved"), ("archive", "__moved")):
            out[f"{part}/{name}"] = rows.where(test).drop("__moved")
    return out


def run_archive_closed_deals(spark, root, as_of: dt.datetime | None = None) -> DataFrame:
    """``as_of`` is by default the time of the latest lead."""
    t = load_tables(spark, root)
    frames = archive_closed_deals(t, as_of or data_clock(t.leads))
    return write_outputs(spark, new_output_folder(spark, "archive-deals"), frames)["deals"]
