"""What the request feed did, row by row: status changes, differences between
the tables before and after, and headline totals that follow every request.

All three read the events or rows of a strict replay (see ``replay``), in which
each request has the outcome it would have one at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.periods import Bounds
from ..functions.rows import side_by_side
from ..operators.dashboard import dashboard_stats
from ..operators.reports import order_kpis
from ..session import new_output_folder
from ..sources.schemas import BUSINESS_TABLES, columns
from ..sources.tables import load_tables
from .feed import FeedRun
from .jobs import write_outputs
from .numbering import last_known, previous_in_key
from .replay import TABLES, _touched, replay, replay_events
from .requests import prepared_requests

TOTALS = {"total_leads": "bigint", "deals_won": "bigint", "total_revenue": "decimal(22,2)", "total_orders": "bigint",
          "order_revenue": "decimal(22,2)"}


def _row() -> Column:
    return F.concat_ws(":", "entity", "id")


def _stored_states(tables, events: DataFrame) -> DataFrame:
    """The rows that events name, as stored, as events before the first request."""
    events = events.select("entity", "id").distinct()
    found = []
    for entity, name in TABLES.items():
        if entity == "employee":
            continue
        rows = _touched(tables[name], [("id", events.where(F.col("entity") == entity).select("id"))])
        amount = {"opportunity": F.col("value"), "order": F.col("total_amount")}.get(entity, F.lit(None))
        if entity == "lead":
            lines = _touched(tables["lead_products"], [("lead_id", rows.select("id"))])
            sums = lines.groupBy(F.col("lead_id").alias("__lead")).agg(F.sum("total_price").alias("__sum"))
            rows, amount = rows.join(sums, F.col("id") == F.col("__lead"), "left"), F.col("__sum")
        found.append(rows.select(
            F.lit(-1).cast("long").alias("seq"), F.lit(entity).alias("entity"), "id", F.lit(True).alias("alive"),
            F.struct(F.col("status").alias("v")).alias("status"), F.struct(amount.cast("decimal(22,2)").alias("v")).alias("amount")))
    return reduce(DataFrame.unionByName, found)


def status_history(events: DataFrame, tables) -> DataFrame:
    """One row per request and row whose status it changed: seq, entity, id,
    from_status (null for a new row), to_status, changed_at, actor_id and
    previous_seq, the request that changed this row's status before.

    ``events`` are those of all requests since ``tables`` were stored.
    """
    said = events.where("status IS NOT NULL")
    rows = said.unionByName(_stored_states(tables, said), allowMissingColumns=True).select(
        "seq", "at", "actor_id", "entity", "id", F.col("status.v").alias("status"), _row().alias("row"))
    changed = previous_in_key(rows, "row", "seq", "status", "from_status").where(
        "seq >= 0 AND NOT from_status <=> status")
    return previous_in_key(changed, "row", "seq", "seq", "previous_seq").select(
        "seq", "entity", "id", "from_status", F.col("status").alias("to_status"), F.col("at").alias("changed_at"), "actor_id", "previous_seq")


def row_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """table_name, id, change (added, removed or changed) and the names of the
    changed columns, for every id that differs; updated_at is not compared."""
    parts = []
    for name in after:
        compared = [c for c in columns(name) if c not in ("id", "updated_at")]
        a = before[name].select(F.col("id").alias("__a"), F.struct(*compared).alias("a"))
        b = after[name].select(F.col("id").alias("__b"), F.struct(*compared).alias("b"))
        differing = F.array_compact(F.array(*(F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in sorted(compared))))
        change = F.when(F.col("__a").isNull(), "added").when(F.col("__b").isNull(), "removed").otherwise("changed")
        parts.append(a.join(b, F.col("__a") == F.col("__b"), "full").select(
            F.lit(name).alias("table_name"), F.coalesce("__a", "__b").alias("id"), change.alias("change"),
            F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("columns"))
            .where("change <> 'changed' OR size(columns) > 0"))
    return reduce(DataFrame.unionByName, parts)


def _share(alive: Column, status: Column, amount: Column) -> Column:
    """What a row in this state adds to the totals."""
    is_lead, is_order = F.col("entity") == "lead", F.col("entity") == "order"
    won = alive & ~is_order & F.coalesce(status == "Won", F.lit(False))
    sold = alive & is_order & F.coalesce(status == "Delivered", F.lit(False))
    worth = F.coalesce(amount, F.lit(0))
    adds = {"total_leads": alive & is_lead, "deals_won": won & is_lead, "total_revenue": F.when(won, worth),
            "total_orders": sold, "order_revenue": F.when(sold, worth)}
    return F.struct(*(F.coalesce(v.cast(TOTALS[k]), F.lit(0).cast(TOTALS[k])).alias(k) for k, v in adds.items()))


def total_changes(events: DataFrame, tables) -> DataFrame:
    """day and the signed change of each total by the requests of that day.

    ``tables`` are those before the first of the events."""
    rows = events.where("entity IN ('lead', 'opportunity', 'order')")
    rows = rows.unionByName(_stored_states(tables, rows), allowMissingColumns=True).withColumn("row", _row())
    known = last_known(rows, "row", "seq", ["status", "amount", "alive"]).where("seq >= 0")
    was = _share(F.coalesce("last_alive", F.lit(False)), F.col("last_status.v"), F.col("last_amount.v"))
    now = _share(F.col("alive"), F.coalesce("status", "last_status")["v"], F.coalesce("amount", "last_amount")["v"])
    moved = known.select(F.to_date("at").alias("day"), was.alias("was"), now.alias("now"))
    return moved.groupBy("day").agg(*(F.sum(F.col(f"now.{c}") - F.col(f"was.{c}")).cast(kind).alias(c) for c, kind in TOTALS.items()))


def recount(tables) -> DataFrame:
    """The totals counted over whole tables, in one row."""
    always = Bounds(None, None)
    board = dashboard_stats(tables["leads"], tables["lead_products"], tables["opportunities"], always)
    orders = order_kpis(tables["sales_orders"], always).select(F.col("total_revenue").alias("order_revenue"), "total_orders")
    return side_by_side(board, orders).select(
        F.col("totalLeads").alias("total_leads"), F.col("dealsWon").alias("deals_won"),
        F.col("totalRevenue").alias("total_revenue"), "total_orders", "order_revenue")


def totals_by_day(stored: DataFrame, changes: DataFrame, days: DataFrame) -> DataFrame:
    """Each total at the end of each of ``days``: the one row of ``stored``
    plus all changes up to that day."""
    moved = changes.groupBy("day").agg(*(F.sum(c).alias(c) for c in TOTALS))
    daily = stored.select(F.lit(None).cast("date").alias("day"), *TOTALS).unionByName(
        days.select("day").distinct().join(moved, "day", "left"))
    # The window spans one row per day, after the stored totals.
    running = Window.orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", *(F.sum(F.coalesce(c, F.lit(0))).over(running).cast(kind).alias(c) for c, kind in TOTALS.items())
                        ).where("day IS NOT NULL")


def keep_totals(run: FeedRun, stored: dict[str, DataFrame], feed: DataFrame, epoch_width: int | None = None) -> DataFrame:
    """Totals at the end of each day of the feed, day and one column each.

    ``run`` follows ``total_changes``.  The stored tables are counted once, for
    its first epoch; when more requests come, only they are applied and their
    changes added.
    """
    counted = f"{run.folder}/totals_before"
    if not run.exists(counted):
        recount(stored).write.parquet(counted)
    run.run(stored, feed, epoch_width)
    changes = run.followed("day date, " + ", ".join(f"{c} {kind}" for c, kind in TOTALS.items()))
    return totals_by_day(run.spark.read.parquet(counted), changes, feed.select(F.to_date("at").alias("day")))


# --- jobs over stored tables ----------------------------------------------

def run_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Follow every status through the feed and write the history as a table."""
    t = load_tables(spark, root)
    events = replay_events(t, prepared_requests(t.change_requests).checkpoint()).checkpoint()
    return write_outputs(spark, new_output_folder(spark, "status-history"), {"history": status_history(events, t)})["history"]


def run_feed_row_changes(spark: SparkSession, root: str) -> DataFrame:
    """Show what the feed would change in the ten tables."""
    t = load_tables(spark, root)
    outcome = replay(t, prepared_requests(t.change_requests).checkpoint())
    return row_changes(outcome.before, outcome.after)


def run_keep_kpis_current(spark: SparkSession, root: str, epoch_width: int | None = None) -> DataFrame:
    """Apply the feed and write the totals at the end of each day."""
    t = load_tables(spark, root)
    run = FeedRun(spark, new_output_folder(spark, "totals-feed"), follow=total_changes)
    totals = keep_totals(run, {n: t[n] for n in BUSINESS_TABLES}, t.change_requests, epoch_width)
    return write_outputs(spark, new_output_folder(spark, "totals"), {"totals": totals})["totals"]
