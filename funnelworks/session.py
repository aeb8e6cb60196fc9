"""Spark session settings and the shared output folder.

Jobs that write (snapshots, exports, batch changes) write into a fresh
sub-folder of the cluster's shared checkpoint folder, which the session names
in ``spark.checkpoint.dir``.  The folder is read from the session, never
invented here, so executors on any host see the same files.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of DataFrames that are no longer referenced are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "funnelworks",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE on).  The
    master and the number of shuffle partitions stay as the cluster sets them
    unless given."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()



def adopt_checkpoint_setting(spark: SparkSession) -> None:
    """Use the session's ``spark.checkpoint.dir`` for ``DataFrame.checkpoint``
    when the context has no checkpoint folder yet.  A session that runs in one
    process on one machine (``local[...]``) gets a new temporary folder when
    none is named; a cluster never does."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            named = tempfile.mkdtemp(prefix="funnelworks-")
        if named:
            sc.setCheckpointDir(named)


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs."""
    adopt_checkpoint_setting(spark)
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return found.rstrip("/")


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of a writing job."""
    return f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
