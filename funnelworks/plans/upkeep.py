"""Clean-up jobs on stored leads: merging those entered more than once, and
handing open ones without an active owner to the sales staff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.periods import data_clock
from ..operators.quality import duplicate_lead_members
from ..session import new_output_folder
from ..sources.schemas import columns
from ..sources.tables import load_tables
from .jobs import write_outputs
from .numbering import number_rows

REFERRING = {"lead_products": "line_count", "opportunities": "opportunity_count", "quotations": "quotation_count"}


def merge_duplicate_leads(t) -> dict[str, DataFrame]:
    """New leads and tables that refer to them, and ``merges``: which lead
    (id) went into which (kept_id).

    Of the leads that share a normalised company name and phone digits the one
    with the smallest id stays.  Where it has nothing, it takes the value of the
    smallest id that has one.
    """
    leads = t["leads"]
    members = duplicate_lead_members(leads).select(F.col("id").alias("__id"), F.col("first_id").alias("kept_id")).distinct().checkpoint()
    merges = members.where("__id <> kept_id").select(F.col("__id").alias("id"), "kept_id")
    filled = [c for c in columns("leads") if c != "id"]
    has = {c: F.col(c).isNotNull() & (F.col(c) != "") if isinstance(leads.schema[c].dataType, StringType) else F.col(c).isNotNull() for c in filled}
    # Partial minima per task, so a group of any size is no burden for one.
    offers = leads.join(members, F.col("id") == F.col("__id")).groupBy("kept_id").agg(*(
        F.min_by(c, F.when(has[c], F.col("id"))).alias(f"__{c}") for c in filled))
    rows = leads.join(merges.select(F.col("id").alias("__gone")), F.col("id") == F.col("__gone"), "left_anti").join(
        offers, F.col("id") == F.col("kept_id"), "left")
    out = {"leads": rows.select("id", *(F.when(has[c], F.col(c)).otherwise(F.coalesce(f"__{c}", c)).alias(c) for c in filled)), "merges": merges}
    renamed = merges.select(F.col("id").alias("__gone"), "kept_id")
    for name in REFERRING:
        moved = t[name].join(renamed, F.col("lead_id") == F.col("__gone"), "left")
        out[name] = moved.withColumn("lead_id", F.coalesce("kept_id", "lead_id")).select(*columns(name))
    return out


def with_merge_counts(merged: dict[str, DataFrame]) -> DataFrame:
    """The merged leads with the number of leads merged into each and of rows that refer to it."""
    out = merged["leads"]
    for name, column, count in [("merges", "kept_id", "merged_leads"), *((n, "lead_id", c) for n, c in REFERRING.items())]:
        counted = merged[name].groupBy(F.col(column).alias("__of")).agg(F.count(F.lit(1)).alias("__n"))
        out = out.join(counted, F.col("id") == F.col("__of"), "left").withColumn(count, F.coalesce("__n", F.lit(0)).cast("long")).drop("__of", "__n")
    return out


def reassign_open_leads(leads: DataFrame, employees: DataFrame, at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(new leads, moves): open leads whose owner is missing or not active go
    to the active salespeople in turn, in order of ids.  Without anybody to
    take them the job fails."""
    active = employees.where("is_active")
    owners = active.select(F.col("id").alias("__owner")).distinct()
    stray = leads.where("status IS NULL OR status NOT IN ('Won', 'Lost')").join(owners, F.col("assigned_to") == F.col("__owner"), "left_anti")
    moving = number_rows(stray.select("id", "lead_id", F.col("assigned_to").alias("previous_owner")), ["id"], 0, alias="n").checkpoint()
    receivers = number_rows(active.where("role = 'salesperson'").select(F.col("id").alias("new_owner")).distinct(), ["new_owner"], -1, alias="turn").checkpoint()
    count = receivers.count()
    if not count:
        if moving.isEmpty():
            return leads, moving.select("id", "lead_id", "previous_owner", F.lit(None).cast("long").alias("new_owner"))
        raise ValueError("open leads need an owner, but no active salesperson can take them")
    moves = moving.join(receivers, F.pmod(F.col("n") - 1, F.lit(count)) == F.col("turn")).select("id", "lead_id", "previous_owner", "new_owner")
    given = moves.select(F.col("id").alias("__id"), "new_owner").distinct()
    moved = F.col("new_owner").isNotNull()
    new = leads.join(given, F.col("id") == F.col("__id"), "left").withColumn("assigned_to", F.coalesce("new_owner", "assigned_to")).withColumn(
        "updated_at", F.when(moved, F.lit(at).cast("timestamp_ntz")).otherwise(F.col("updated_at")))
    return new.select(*columns("leads")), moves


# --- jobs over stored tables ----------------------------------------------

def run_merge_duplicate_leads(spark, root) -> DataFrame:
    written = write_outputs(spark, new_output_folder(spark, "merge-leads"), merge_duplicate_leads(load_tables(spark, root)))
    return with_merge_counts(written)


def run_reassign_open_leads(spark, root, at: dt.datetime | None = None) -> DataFrame:
    """``at`` is the time of the change, by default that of the latest lead."""
    t = load_tables(spark, root)
    leads, moves = reassign_open_leads(t.leads, t.employees, at or data_clock(t.leads))
    return write_outputs(spark, new_output_folder(spark, "reassign-leads"), {"leads": leads, "moves": moves})["moves"]
