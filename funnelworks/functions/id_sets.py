"""Large sets of whole-number ids, looked up where the rows lie.

A set is packed into bitmaps of 32,768 neighbouring ids, 4 KB each, which every
task gets; so a wide table is searched in one pass and none of it is shuffled.
A set whose ids lie too far apart for that is joined instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import adopt_checkpoint_setting

#: Bitmaps that are sent to every task at most, 32 MB in all.
SENT_BITMAPS = 8_192


@dataclass(frozen=True)
class IdSet:
    rows: DataFrame
    packed: bool


def id_set(ids: DataFrame, most: int = SENT_BITMAPS) -> IdSet:
    """The set of the values in the one column of ``ids``; nulls do not count."""
    adopt_checkpoint_setting(ids.sparkSession)
    found = ids.toDF("__id").where("__id IS NOT NULL")
    bucket = F.bitmap_bucket_number("__id").alias("__bucket")
    if found.select(bucket).distinct().count() > most:
        return IdSet(found.distinct(), False)
    return IdSet(found.groupBy(bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position("__id")).alias("__bits")).checkpoint(), True)


def marked(table: DataFrame, column: str, ids: IdSet, alias: str) -> DataFrame:
    """Adds ``alias``: whether ``column`` is in the set (false for null)."""
    if not ids.packed:
        return (table.join(ids.rows, F.col(column) == F.col("__id"), "left")
                .withColumn(alias, F.col("__id").isNotNull()).drop("__id"))
    at = F.bitmap_bit_position(column)
    byte = F.conv(F.hex(F.substring("__bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1
    return (table.join(F.broadcast(ids.rows), F.bitmap_bucket_number(column) == F.col("__bucket"), "left")
            .withColumn(alias, F.coalesce(hit, F.lit(False))).drop("__bucket", "__bits"))
