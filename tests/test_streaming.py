"""Streams give the batch answer whatever the micro-batches, across a stop
and restart from the checkpoint."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelworks.plans.requests import ingest_change_requests
from funnelworks.sources.tables import scan_table
from funnelworks.streaming import jobs as s


def _split_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files, in seq order, into a fresh folder."""
    ordered = df.withColumn("__part", F.ntile(parts).over(Window.orderBy("seq")))
    for p in range(1, parts + 1):
        ordered.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(f"{folder}/part{p}")


def test_request_counts_survive_a_restart(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feed = scan_table(spark, root, "change_requests")
    work = tempfile.mkdtemp(prefix="fw-stream-", dir="/tmp")
    _split_files(spark, feed, f"{work}/staged", 4)
    inbox = f"{work}/inbox"
    os.makedirs(inbox)
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(f"{work}/staged") for f in fs if f.endswith(".parquet"))
    for i, f in enumerate(files[:2]):
        os.link(f, f"{inbox}/f{i}.parquet")
    out, ck = f"{work}/out", f"{work}/ck"
    s.start_aggregate(s.request_counts_hourly(s.read_stream(spark, inbox, "change_requests", 1)), out, ck).awaitTermination()
    for i, f in enumerate(files[2:], start=2):
        os.link(f, f"{inbox}/f{i}.parquet")
    # A redelivered copy of the first file arrives late as well.
    os.link(files[0], f"{inbox}/late-copy.parquet")
    s.start_aggregate(s.request_counts_hourly(s.read_stream(spark, inbox, "change_requests", 1)), out, ck).awaitTermination()
    agg = s.request_counts_hourly(feed)
    got = {tuple(r) for r in s.latest_result(spark, out, s.KEYS["window_start"], agg.schema).collect()}
    want = {tuple(r) for r in agg.collect()}
    assert got == want


def test_ingest_stream_matches_batch_ingest(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    work = tempfile.mkdtemp(prefix="fw-ingest-", dir="/tmp")
    s.start_ingest(s.table_stream(spark, root, "change_requests", 1), work, f"{work}/ck").awaitTermination()
    got = s.ingested(spark, work)
    want = ingest_change_requests(scan_table(spark, root, "change_requests"))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_ingest_stream_restart_drops_late_redeliveries(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feed = scan_table(spark, root, "change_requests")
    work = tempfile.mkdtemp(prefix="fw-ingest-restart-", dir="/tmp")
    _split_files(spark, feed, f"{work}/staged", 3)
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(f"{work}/staged") for f in fs if f.endswith(".parquet"))
    inbox = f"{work}/inbox"
    os.makedirs(inbox)
    os.link(files[0], f"{inbox}/f0.parquet")
    out, ck = f"{work}/out", f"{work}/ck"
    s.start_ingest(s.read_stream(spark, inbox, "change_requests", 1), out, ck).awaitTermination()
    for i, f in enumerate(files[1:], start=1):
        os.link(f, f"{inbox}/f{i}.parquet")
    os.link(files[0], f"{inbox}/late-copy.parquet")
    s.start_ingest(s.read_stream(spark, inbox, "change_requests", 1), out, ck).awaitTermination()
    got = s.ingested(spark, out)
    want = ingest_change_requests(feed)
    assert got.count() == want.count() == feed.select("seq").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
