"""Folding one-row results together without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row frames.

    Each frame is padded with typed nulls for the others' columns, the frames
    are unioned (a handful of rows) and folded by taking each column's only
    non-null value: no join, so no nested-loop or Cartesian plan.
    """
    fields = [f for df in frames for f in df.schema.fields]
    padded = []
    for df in frames:
        own = set(df.columns)
        padded.append(df.select(*[F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name)
                                  for f in fields]))
    union = reduce(DataFrame.unionByName, padded)
    return union.agg(*[F.first(f.name, ignorenulls=True).alias(f.name) for f in fields])
