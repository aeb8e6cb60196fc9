"""Lookups and nesting shared by the entity views and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def employee_names(employees: DataFrame) -> DataFrame:
    """One name per employee id (inactive staff included).

    Reduced to one row per id so that a repeated key can never multiply the
    rows it is joined to.
    """
    return employees.groupBy("id").agg(F.min("name").alias("name"))


def with_employee_name(df: DataFrame, employees: DataFrame, fk: str, alias: str) -> DataFrame:
    """Adds the name of the employee named by ``fk``; null when unmatched."""
    names = employee_names(employees).select(
        F.col("id").alias(f"__{alias}_id"), F.col("name").alias(alias))
    return (df.join(names, F.col(fk) == F.col(f"__{alias}_id"), "left")
            .drop(f"__{alias}_id"))


def nest_children(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str,
                  fields: list, alias: str, sort_by: list[str] | None = None) -> DataFrame:
    """Attach child rows as an array sorted by ``sort_by`` (default child id).

    Children are grouped once by their parent key (a shuffle on that key) and
    left-joined; parents without children get ``[]``, never null.
    """
    sort_by = sort_by or ["id"]
    keyed = children.select(
        F.col(child_key).alias("__parent"),
        F.struct(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(sort_by)],
                 F.struct(*fields).alias("row")).alias("__item"))
    nested = (keyed.where(F.col("__parent").isNotNull())
              .groupBy("__parent")
              .agg(F.sort_array(F.collect_list("__item")).alias("__items"))
              .select("__parent", F.transform("__items", lambda x: x["row"]).alias(alias)))
    return (parents.join(nested, F.col(parent_key) == F.col("__parent"), "left")
            .drop("__parent")
            .withColumn(alias, F.coalesce(F.col(alias), F.array().cast(nested.schema[alias].dataType))))


def child_counts(children: DataFrame, child_key: str, alias: str, distinct: str | None = None) -> DataFrame:
    """Per-parent count of children (partial aggregation before the shuffle)."""
    agg = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    return children.groupBy(F.col(child_key).alias("__parent")).agg(agg.alias(alias))


def with_child_count(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str,
                     alias: str, distinct: str | None = None) -> DataFrame:
    counts = child_counts(children, child_key, alias, distinct)
    return (parents.join(counts, F.col(parent_key) == F.col("__parent"), "left")
            .drop("__parent")
            .withColumn(alias, F.coalesce(F.col(alias), F.lit(0)).cast("long")))
