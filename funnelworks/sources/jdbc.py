"""Relational store connector: partitioned reads and append-only writes.

Tables are read in parallel slices of ``id`` (one JDBC query per slice)
between the table's smallest and largest id, so no single task pulls a
whole table.  Appends write only rows whose id the store does not hold yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import BUSINESS_TABLES, SCHEMAS


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict) -> tuple[int, int]:
    query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row[0] or 0), int(row[1] or 0)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partitions: int = 64) -> DataFrame:
    """One stored table, read in ``partitions`` id ranges, with declared types."""
    props = dict(properties or {})
    lo, hi = id_bounds(spark, url, table, props)
    df = spark.read.jdbc(url, table, column="id", lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, partitions), properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def read_jdbc_tables(spark: SparkSession, url: str, properties: dict | None = None,
                     partitions: int = 64, names=BUSINESS_TABLES) -> dict[str, DataFrame]:
    return {n: read_jdbc_table(spark, url, n, properties, partitions) for n in names}


def append_new_rows(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                    partitions: int = 64) -> None:
    """Append the rows whose id is not yet stored (safe to re-run)."""
    spark = rows.sparkSession
    stored = read_jdbc_table(spark, url, table, properties, partitions).select(F.col("id").alias("__id"))
    fresh = rows.join(stored, F.col("id") == F.col("__id"), "left_anti")
    fresh.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
