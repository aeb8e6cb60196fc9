"""Ordered work without a single-task window: dense numbering of new rows
and the previous value per key.

New rows get consecutive ids in request order.  A global ``row_number``
would pull every row into one task, so rows are sorted into ranges, one per
task, and stored with their place in their range.  The ranges are counted (a
tiny table, one row each), and running totals of those counts give every range
its first number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import adopt_checkpoint_setting

#: ``monotonically_increasing_id`` holds the partition above this many bits of the row's place.
PLACE_BITS = 33


def number_rows(df: DataFrame, order_cols: list[str | Column], start: int, alias: str = "new_id",
                ranges: int | None = None) -> DataFrame:
    """Adds ``alias`` = start + 1, start + 2, ... in the order of ``order_cols``.

    Ranges are cut by all ordering columns from a sample of the rows, so they
    stay even when most rows share the first column's value.  The result keeps
    one partition per range, in order; ``ranges`` fixes their number.
    """
    adopt_checkpoint_setting(df.sparkSession)
    ranged = df.repartitionByRange(ranges, *order_cols) if ranges else df.repartitionByRange(*order_cols)
    # Stored once: the places must not change when a lost task runs again.
    placed = ranged.sortWithinPartitions(*order_cols).withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__at", PLACE_BITS)
    counts = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__c"))
    # The window spans one row per range.
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__c").over(running), F.lit(0)).alias("__off"))
    place = F.col("__at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (placed.join(F.broadcast(offsets), part == F.col("__part"))
            .withColumn(alias, (F.lit(start + 1) + F.col("__off") + place).cast("long"))
            .drop("__at", "__part", "__off"))


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest stored id, 0 for an empty table."""
    found = df.agg(F.max(column)).first()[0]
    return int(found or 0)


def previous_in_key(df: DataFrame, key: str, order: str, value: str, alias: str = "previous",
                    width: int = 100_000) -> DataFrame:
    """Adds ``alias`` = ``value`` of the previous row (by ``order``) with the
    same ``key``; null for a key's first row.

    Rows are cut into chunks of ``width`` consecutive ``order`` values.  Each
    (key, chunk) window holds at most ``width`` rows, and a chunk's first row
    takes the last value of the key's previous chunk from a table with one
    row per (key, chunk).  A key holding most of the rows is therefore spread
    over many tasks instead of one window partition.
    """
    chunked = df.withColumn("__chunk", (F.col(order) / F.lit(width)).cast("long"))
    inside = Window.partitionBy(key, "__chunk").orderBy(order)
    local = (chunked.withColumn("__lag", F.lag(value).over(inside))
             .withColumn("__first", F.row_number().over(inside) == 1))
    lasts = chunked.groupBy(key, "__chunk").agg(F.max_by(value, order).alias("__last"))
    # One row per (key, chunk): the window spans a key's chunks, not its rows.
    across = Window.partitionBy(key).orderBy("__chunk")
    carry = lasts.select(key, "__chunk", F.lag("__last").over(across).alias("__carry"))
    return (local.join(carry, [key, "__chunk"])
            .withColumn(alias, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__lag")))
            .drop("__chunk", "__lag", "__first", "__carry"))


def last_known(df: DataFrame, key: str, order: str, values: list[str], width: int = 100_000) -> DataFrame:
    """Adds ``last_<value>`` for each of ``values``: the latest one that is not
    null among earlier rows (by ``order``, at least -1) with the same ``key``.

    As in ``previous_in_key``, a key's rows are cut into chunks, and what was
    known before a chunk comes from a table with one row per key and chunk.
    """
    chunked = df.withColumn("__chunk", (F.col(order) / F.lit(width)).cast("long"))
    earlier = Window.partitionBy(key, "__chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = chunked.select("*", *(F.last(v, ignorenulls=True).over(earlier).alias(f"__in_{v}") for v in values))
    lasts = chunked.groupBy(key, "__chunk").agg(*(
        F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(v) for v in values))
    # One row per (key, chunk): the window spans a key's chunks, not its rows.
    before = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select(key, "__chunk", *(F.last(v, ignorenulls=True).over(before).alias(f"__before_{v}") for v in values))
    return inside.join(carry, [key, "__chunk"]).select(
        *df.columns, *(F.coalesce(f"__in_{v}", f"__before_{v}").alias(f"last_{v}") for v in values))
