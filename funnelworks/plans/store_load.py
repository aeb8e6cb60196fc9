"""Making the stored tables fit to load into the relational store.

The store refuses values outside their column, repeated unique values and
lines without a parent.  Such rows go to a quarantine as they are.  Any other
reference that leads nowhere is cleared, as the store does when a row that
others refer to is deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.quality import check_domains, check_references, check_unique
from ..session import new_output_folder
from ..sources.schemas import BUSINESS_TABLES, SPECS, columns
from ..sources.tables import load_tables
from .archive import LINES
from .jobs import write_outputs


#: Faults that are sent to every task at most, some 10 MB; more of them meet the tables by a shuffle.
SENT_FAULTS = 100_000


def _joined_by(faults: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """How parts of checkpointed faults are joined.  Spark takes a checkpoint
    for as large as what it was made from, and would shuffle every table to
    meet a few faults."""
    return F.broadcast if faults.count() <= SENT_FAULTS else lambda part: part


def _of(faults: DataFrame, table: str) -> DataFrame:
    return faults.where(F.col("table_name") == table).select(F.col("id").alias("__id"), "refused", "cleared")


def load_faults(t) -> DataFrame:
    """table_name, id, refused (columns for which the row can't be loaded) and
    cleared (column_name and missing: references to set to null) of all rows
    with a fault.  A row has one or the other, never both."""
    orphans = [t[name].where(F.col(column).isNull()).select(F.lit(name).alias("table_name"), "id", F.lit(column).alias("column_name"))
               for name, (_, column) in LINES.items()]
    own = reduce(DataFrame.unionByName, [check.select("table_name", "id", "column_name") for check in (check_domains(t), check_unique(t))]
                 + orphans).distinct().checkpoint()
    # Only lines need a parent, and nothing refers to lines: what the checks leave of the other tables is final.
    sent = _joined_by(own)
    parents = {name: t[name].join(sent(own.where(F.col("table_name") == name).select(F.col("id").alias("__id"))), F.col("id") == F.col("__id"), "left_anti")
               for name in BUSINESS_TABLES}
    needed = F.lit(False)
    for name, (_, column) in LINES.items():
        needed = needed | ((F.col("table_name") == name) & (F.col("column_name") == column))
    faults = check_references(t, parents).withColumn("refuses", needed).unionByName(
        own.withColumn("refuses", F.lit(True)), allowMissingColumns=True)
    found = faults.groupBy("table_name", "id").agg(
        F.sort_array(F.collect_set(F.when(F.col("refuses"), F.col("column_name")))).alias("refused"),
        F.collect_set(F.when(~F.col("refuses"), F.struct("column_name", "missing"))).alias("cleared"))
    return found.withColumn("cleared", F.when(F.size("refused") == 0, F.col("cleared")).otherwise(F.array()))


def prepare_store_load(t) -> dict[str, DataFrame]:
    """``faults``, and of each table ``load/<table>``, the rows to load, and
    ``quarantine/<table>``, the refused ones unchanged."""
    out = {"faults": load_faults(t).checkpoint()}
    sent = _joined_by(out["faults"])
    for name in BUSINESS_TABLES:
        rows = t[name].join(sent(_of(out["faults"], name)), F.col("id") == F.col("__id"), "left")
        refused = F.coalesce(F.size("refused") > 0, F.lit(False))
        references = {column for column, _ in SPECS[name].references}
        dangling = lambda column: F.coalesce(F.exists("cleared", lambda c: c["column_name"] == column), F.lit(False))
        out[f"load/{name}"] = rows.where(~refused).select(*(
            F.when(~dangling(c), F.col(c)).alias(c) if c in references else c for c in columns(name)))
        out[f"quarantine/{name}"] = rows.where(refused).select(*columns(name))
    return out


def run_prepare_store_load(spark, root) -> DataFrame:
    """Refused and altered rows with the columns at fault."""
    faults = write_outputs(spark, new_output_folder(spark, "store-load"), prepare_store_load(load_tables(spark, root)))["faults"]
    refused = F.size("refused") > 0
    return faults.select("table_name", "id", F.when(refused, "refused").otherwise("cleared").alias("outcome"), F.when(
        refused, F.col("refused")).otherwise(F.sort_array("cleared.column_name")).alias("columns"))
