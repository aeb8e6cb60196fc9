"""Writing several independent results at once.

Spark schedules jobs submitted from different threads side by side, so
independent outputs of one run (new tables, rejects, check results) are
written concurrently instead of one after another.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def write_parquet_all(frames: dict[str, DataFrame], folder: str, max_parallel: int = 4) -> None:
    """Write every frame to ``folder/<name>``; fails if any write fails."""
    def write(item):
        name, df = item
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(frames)))) as pool:
        list(pool.map(write, frames.items()))


def read_parquet_all(spark: SparkSession, names, folder: str) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{folder}/{n}") for n in names}
