"""Typed scans of the stored tables.

Every table is read with its declared schema.  A stored column whose type
differs from the declaration is an error, never a silent cast, so a drifted
export cannot flow into revenue figures unnoticed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import adopt_checkpoint_setting
from .schemas import ALL_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found) -> None:
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for col, dtype in declared.items():
        if col not in stored:
            problems.append(f"{col} missing")
        elif stored[col] != dtype:
            problems.append(f"{col} is {stored[col].simpleString()}, declared {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


_VERIFIED: set[str] = set()


def scan_table(spark: SparkSession, root: str, name: str, verify: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    With ``verify`` the stored Parquet schema (footers only, no data) is
    compared with the declaration, once per path and process.
    """
    path = table_path(root, name)
    if verify and path not in _VERIFIED:
        check_schema(name, spark.read.parquet(path).schema)
        _VERIFIED.add(path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy, cached bundle of the stored tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, verify: bool = True):
        adopt_checkpoint_setting(spark)
        self.spark = spark
        self.root = root
        self.verify = verify
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.root, name, self.verify)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return self[name]
        raise AttributeError(name)

    def register_views(self, names=ALL_TABLES) -> None:
        for n in names:
            self[n].createOrReplaceTempView(n)


def load_tables(spark: SparkSession, root: str, verify: bool = True) -> Tables:
    return Tables(spark, root, verify)
