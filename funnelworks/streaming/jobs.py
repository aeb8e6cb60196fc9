"""Structured Streaming jobs over the request feed and the order tables.

Every job reads its table as a file stream (new Parquet files are new
input), keeps its progress and state in a checkpoint folder, and writes
through ``foreachBatch`` into a folder per micro-batch id.  A replayed
micro-batch after a restart finds its batch already committed and writes
nothing (an unfinished attempt is redone in a fresh folder), so output is
exactly-once; the final result is the same whatever the micro-batch
boundaries.  Running aggregates use update mode: a micro-batch writes only
the groups it changed, and reading folds the updates so each group takes
its newest value.  Nothing is dropped for lateness: the aggregates keep every
key (days, hours, products) in the state store, however late a row comes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.numbers import money_sum
from ..plans.requests import parse_requests
from ..session import new_output_folder
from ..sources.schemas import SCHEMAS
from ..sources.tables import scan_table, table_path

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None,
                name_filter: str | None = None) -> DataFrame:
    """A table as a stream of its Parquet files, in file order, typed."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The stored ``<table>.parquet`` of a data folder, one file or a folder of
    parts, read as a stream."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, table))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return read_stream(spark, table_path(root, table), table, files_per_batch)
    return read_stream(spark, root, table, files_per_batch, f"{table}.parquet")


class _Folders:
    """Hadoop file-system helpers for batch folders (on the Spark driver)."""

    def __init__(self, spark: SparkSession, base: str):
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self.path(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def children(self, folder: str) -> list[str]:
        p = self.path(folder)
        if not self.fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self.fs.listStatus(p) if s.isDirectory())

    def committed_attempt(self, batch_folder: str) -> str | None:
        for attempt in self.children(batch_folder):
            if self.fs.exists(self.path(f"{batch_folder}/{attempt}/_SUCCESS")):
                return f"{batch_folder}/{attempt}"
        return None


def _write_once(df: DataFrame, batch_folder: str) -> None:
    """Write a micro-batch into a fresh attempt folder unless an earlier
    attempt of the same batch already committed (a replay after restart).
    Nothing written before is ever overwritten."""
    if _Folders(df.sparkSession, batch_folder).committed_attempt(batch_folder):
        return
    df.write.mode("errorifexists").parquet(f"{batch_folder}/attempt={uuid.uuid4().hex[:12]}")


def read_committed(spark: SparkSession, base: str, schema) -> DataFrame:
    """One committed attempt of every micro-batch under ``base``, with its
    ``batch_id``; no rows (with ``schema``) when no batch has committed."""
    folders = _Folders(spark, base)
    paths = [a for a in (folders.committed_attempt(f"{base}/{b}") for b in folders.children(base)
                         if b.startswith("batch_id=")) if a]
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int"))
    return spark.read.option("basePath", base).parquet(*paths).drop("attempt")


def _batch_writer(out_folder: str, split=None):
    """foreachBatch sink: each micro-batch id owns one folder per output."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()  # read by every output
        try:
            for name, part in (split(df) if split else {"rows": df}).items():
                _write_once(part, f"{out_folder}/{name}/batch_id={batch_id}")
        finally:
            df.unpersist()
    return write


def _update_writer(out_folder: str):
    """foreachBatch sink for update-mode aggregates: each micro-batch writes
    only the groups it changed, into its own folder."""
    def write(df: DataFrame, batch_id: int) -> None:
        _write_once(df, f"{out_folder}/updates/batch_id={batch_id}")
    return write


def _start(df: DataFrame, writer, checkpoint: str, mode: str, once: bool = True) -> StreamingQuery:
    spark = df.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    w = df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    if once:
        w = w.trigger(availableNow=True)
    return w.start()


# --- ingest ------------------------------------------------------------------

def start_ingest(requests: DataFrame, out_folder: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    deduped = parse_requests(requests.dropDuplicates(["seq"]))

    def split(df: DataFrame) -> dict[str, DataFrame]:
        lines = F.coalesce(F.json_array_length(F.col("m")["products"]), F.json_array_length(F.col("m")["items"]))
        parsed = df.select(
            "seq", "actor_id", "at", "received_at", "entity", "op", "target_id", "parsed",
            F.when(F.col("parsed"), F.sort_array(F.json_object_keys("body"))).alias("set_fields"),
            F.when(F.col("parsed"), lines).cast("int").alias("line_count"))
        bad = df.where(~F.col("parsed")).drop("m", "parsed")
        return {"requests": parsed, "quarantine": bad}

    return _start(deduped, _batch_writer(out_folder, split), checkpoint, "append", once)


def ingested(spark: SparkSession, out_folder: str) -> DataFrame:
    from ..plans.requests import ingest_change_requests
    schema = ingest_change_requests(spark.createDataFrame([], SCHEMAS["change_requests"])).schema
    return read_committed(spark, f"{out_folder}/requests", schema).drop("batch_id")


# --- running aggregates --------------------------------------------------------

def order_revenue_by_day(orders: DataFrame) -> DataFrame:
    """Orders, Delivered orders and Delivered revenue per created_at date."""
    delivered = F.col("status") == "Delivered"
    return orders.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(delivered).alias("delivered_orders"),
        money_sum(F.when(delivered, F.col("total_amount"))).alias("delivered_revenue"))


def request_counts_hourly(requests: DataFrame) -> DataFrame:
    """Distinct requests per UTC hour of ``at``, entity and operation, and how
    many of them arrived more than an hour after ``at``."""
    late = F.col("received_at") > F.col("at") + F.expr("INTERVAL 1 HOUR")
    return (requests.dropDuplicates(["seq"])
            .groupBy(F.window("at", "1 hour").alias("__w"), "entity", "op")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(late).alias("late"))
            .select(F.col("__w.start").alias("window_start"), "entity", "op", "requests", "late"))


def product_units_daily(order_items: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Units and lines per order date and product name (ignoring case).

    Each streamed line is joined to the stored orders for its date; lines of
    unknown orders drop out of the inner join.
    """
    days = sales_orders.select(F.col("id").alias("__oid"), F.to_date("created_at").alias("day"))
    return (order_items.join(days, F.col("order_id") == F.col("__oid"))
            .groupBy("day", F.lower("product_name").alias("__k"))
            .agg(F.min("product_name").alias("product_name"),
                 F.sum("quantity").cast("long").alias("units"), F.count(F.lit(1)).alias("lines")))


def start_aggregate(aggregate: DataFrame, out_folder: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    return _start(aggregate, _update_writer(out_folder), checkpoint, "update", once)


# Grouping keys of each running aggregate, for folding its updates.
KEYS = {"day": ["day"], "window_start": ["window_start", "entity", "op"],
        "product": ["day", "__k"]}


def latest_result(spark: SparkSession, out_folder: str, keys: list[str], schema) -> DataFrame:
    """Current value of every group: its row from the newest micro-batch that
    changed it (one aggregation over the update folders)."""
    updates = read_committed(spark, f"{out_folder}/updates", schema)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
    return latest.select(*keys, *[F.col("__v")[c].alias(c) for c in values])


# --- jobs over stored tables ----------------------------------------------

def _folders(spark, name):
    out = new_output_folder(spark, name)
    return out, f"{out}/_checkpoint"


def run_stream_ingest_change_requests(spark, root, files_per_batch=None):
    out, ck = _folders(spark, "stream-ingest")
    start_ingest(table_stream(spark, root, "change_requests", files_per_batch), out, ck).awaitTermination()
    return ingested(spark, out)


def run_stream_order_revenue_by_day(spark, root, files_per_batch=None):
    out, ck = _folders(spark, "stream-revenue")
    agg = order_revenue_by_day(table_stream(spark, root, "sales_orders", files_per_batch))
    start_aggregate(agg, out, ck).awaitTermination()
    return latest_result(spark, out, KEYS["day"], agg.schema)


def run_stream_request_counts_hourly(spark, root, files_per_batch=None):
    out, ck = _folders(spark, "stream-requests")
    agg = request_counts_hourly(table_stream(spark, root, "change_requests", files_per_batch))
    start_aggregate(agg, out, ck).awaitTermination()
    return latest_result(spark, out, KEYS["window_start"], agg.schema)


def run_stream_product_units_daily(spark, root, files_per_batch=None):
    out, ck = _folders(spark, "stream-units")
    agg = product_units_daily(table_stream(spark, root, "order_items", files_per_batch),
                              scan_table(spark, root, "sales_orders"))
    start_aggregate(agg, out, ck).awaitTermination()
    return latest_result(spark, out, KEYS["product"], agg.schema).drop("__k")


# --- the same final results in DuckDB SQL, for cross-checks ----------------

ORDER_REVENUE_BY_DAY_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS orders,
  count(*) FILTER (WHERE status = 'Delivered') AS delivered_orders,
  CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'Delivered'), 0) AS DECIMAL(22,2)) AS delivered_revenue
FROM sales_orders GROUP BY 1
"""

REQUEST_COUNTS_HOURLY_SQL = """
SELECT date_trunc('hour', "at") AS window_start, entity, op, count(DISTINCT seq) AS requests,
  count(DISTINCT seq) FILTER (WHERE received_at > "at" + INTERVAL 1 HOUR) AS late
FROM change_requests GROUP BY 1, 2, 3
"""

PRODUCT_UNITS_DAILY_SQL = """
SELECT CAST(o.created_at AS DATE) AS day, min(i.product_name) AS product_name,
  CAST(sum(i.quantity) AS BIGINT) AS units, count(*) AS lines
FROM order_items i JOIN sales_orders o ON i.order_id = o.id
GROUP BY 1, lower(i.product_name)
"""
