"""Deletes with the store's cascade rules, as batch table transforms.

Deleting a parent removes its lines (cascade) and sets references to it to
null in other tables (set null).  The set of deleted ids is a DataFrame, so
it may be as large as the table: rows leave by an anti join and references
are cleared by a left join on the deleted keys, never by an ``isin`` list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rows import side_by_side
from ..sources.schemas import columns


@dataclass(frozen=True)
class Cascade:
    table: str
    children: tuple[tuple[str, str], ...] = ()   # (table, fk) removed with the parent
    nulled: tuple[tuple[str, str], ...] = ()     # (table, fk) set to null


CASCADES = {
    "lead": Cascade("leads", children=(("lead_products", "lead_id"),),
                    nulled=(("opportunities", "lead_id"), ("quotations", "lead_id"))),
    "opportunity": Cascade("opportunities", nulled=(("quotations", "opportunity_id"),)),
    "quotation": Cascade("quotations", children=(("quotation_items", "quotation_id"),),
                         nulled=(("sales_orders", "quotation_id"),)),
    "order": Cascade("sales_orders", children=(("order_items", "order_id"),),
                     nulled=(("production_jobs", "order_id"),)),
    "job": Cascade("production_jobs"),
}


def deleted_ids(tables, requests: DataFrame, entity: str) -> DataFrame:
    """Distinct ids named by delete requests of one entity whose row exists;
    deleting an unknown id leaves even rows that refer to it alone."""
    named = (requests.where((F.col("entity") == entity) & (F.col("op") == "delete"))
             .select(F.col("target_id").alias("__del")).distinct())
    return named.join(tables[CASCADES[entity].table].select("id"), F.col("__del") == F.col("id"), "left_semi")


def remove_rows(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    return df.join(ids, F.col(key) == F.col("__del"), "left_anti")


def null_references(df: DataFrame, key: str, ids: DataFrame, table: str) -> DataFrame:
    flagged = df.join(ids.withColumn("__hit", F.lit(True)), F.col(key) == F.col("__del"), "left")
    cols = [F.when(F.col("__hit"), F.lit(None)).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
            if c == key else F.col(c) for c in columns(table)]
    return flagged.select(*cols)


def delete_cascade(tables, requests: DataFrame, entity: str) -> dict[str, DataFrame]:
    """New versions of every table the delete touches."""
    rule = CASCADES[entity]
    ids = deleted_ids(tables, requests, entity)
    out = {rule.table: remove_rows(tables[rule.table], "id", ids)}
    for child, fk in rule.children:
        out[child] = remove_rows(tables[child], fk, ids)
    for other, fk in rule.nulled:
        out[other] = null_references(tables[other], fk, ids, other)
    return out


def delete_summary(tables, requests: DataFrame, entity: str, after: dict[str, DataFrame]) -> DataFrame:
    """table_name, rows_removed, rows_nulled, rows_after for each touched table."""
    rule = CASCADES[entity]
    ids = deleted_ids(tables, requests, entity)
    parts = []
    for name, key, kind in ([(rule.table, "id", "removed")] + [(c, fk, "removed") for c, fk in rule.children]
                            + [(o, fk, "nulled") for o, fk in rule.nulled]):
        before = tables[name].join(ids.withColumn("__hit", F.lit(1)), F.col(key) == F.col("__del"), "left")
        hits = F.count("__hit")
        counts = before.agg(
            (hits if kind == "removed" else F.lit(0)).cast("long").alias("rows_removed"),
            (hits if kind == "nulled" else F.lit(0)).cast("long").alias("rows_nulled"))
        size = after[name].agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(side_by_side(counts, size).select(F.lit(name).alias("table_name"), "rows_removed",
                                                   "rows_nulled", "rows_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
