"""Token totals that follow changes to the corpus.

Documents come, go and are revised in batches.  A batch is turned into signed
entries: plus one document and its tokens for what is added, minus the same
for what it replaces or deletes.  Totals by source, language and tokenizer are
sums of entries, so only the texts of a batch are read and counted, never all.

A batch is first written aside.  Renaming its folder to the next free number
commits it, which only one of several runs can do.  A run that comes second
looks again at what is committed now: its own batch, and there is nothing left
to do, or another one, and it works out its entries anew.  The folder must be
on a file system that renames in one step, as HDFS does.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import adopt_checkpoint_setting
from .tokens import token_ids

KEYS = ("source", "lang", "tokenizer")
ENTRY = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long"
TOTAL = "source string, lang string, tokenizer string, docs long, tokens long"


class TokenTotals:
    """The ledger of one corpus in ``folder``, which all executors can reach."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: str):
        adopt_checkpoint_setting(spark)
        self.spark, self.folder, self.tokenizer = spark, folder.rstrip("/"), tokenizer
        self.version = os.path.splitext(os.path.basename(tokenizer))[0]
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._fs = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._path(f"{self.folder}/commits"))

    def _commits(self) -> list[str]:
        return [f"{self.folder}/commits/{s.getPath().getName()}" for s in self._fs.listStatus(self._path(f"{self.folder}/commits"))]

    def _read(self, commits: list[str], part: str, schema: str) -> DataFrame:
        paths = [f"{c}/{part}" for c in commits]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _commit(self, attempt: str, number: int) -> bool:
        """Give an attempt its number; false if another run took it first."""
        target = self._path(f"{self.folder}/commits/{number:012d}")
        never_replace = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        files = self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        try:
            files.rename(self._fs.makeQualified(self._path(attempt)), self._fs.makeQualified(target), never_replace)
        except Py4JJavaError:
            if not self._fs.exists(target):
                raise
            return False
        return True

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Commit a batch of changes; false if it was committed before.

        ``changes`` has doc_id, text, source, lang, and may have ``revision``
        (of several rows for one document the highest counts, equal ones once)
        and ``deleted``.  A row for a known document replaces it.  A null text
        has no tokens; rows without an id are each a document of their own.
        """
        mark = f"batch-{hashlib.sha256(batch.encode()).hexdigest()}"
        now = None
        while True:
            commits = self._commits()
            if any(self._fs.exists(self._path(f"{c}/{mark}")) for c in commits):
                return False
            if now is None:
                now = self._counted(changes).checkpoint()
            attempt = f"{self.folder}/attempts/{uuid.uuid4().hex}"
            self._entries(now, commits).write.parquet(f"{attempt}/entries")
            (self.spark.read.schema(ENTRY).parquet(f"{attempt}/entries").groupBy(*KEYS)
             .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).write.parquet(f"{attempt}/totals"))
            self._fs.create(self._path(f"{attempt}/{mark}"), False).close()
            if self._commit(attempt, len(commits) + 1):
                return True

    def _counted(self, changes: DataFrame) -> DataFrame:
        """One row per changed document, with the tokens of its newest text."""
        optional = {"revision": F.lit(0), "deleted": F.lit(False)}
        rows = changes.select("doc_id", "source", "lang", "text", *(
            F.col(c) if c in changes.columns else v.alias(c) for c, v in optional.items()))
        rows = rows.withColumn("text", F.when(~F.coalesce("deleted", F.lit(False)), F.col("text")))
        counted = token_ids(rows, self.tokenizer, "doc_id", "source", "lang", "revision", "deleted", counts_only=True)
        return (counted.groupBy("doc_id", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("row"))
                .agg(F.max(F.struct("revision", "deleted", "source", "lang", "n_tokens")).alias("c")).select("doc_id", "c.*"))

    def _entries(self, now: DataFrame, commits: list[str]) -> DataFrame:
        """Plus what ``now`` adds, minus what is held of its documents."""
        added = now.where("NOT coalesce(deleted, false)").select(
            "doc_id", "source", "lang", F.lit(self.version).alias("tokenizer"), F.lit(1).cast("long").alias("docs"),
            F.col("n_tokens").alias("tokens"))
        # Entries are sorted by document, so a scan skips pages outside the batch's range.
        first, last = now.agg(F.min("doc_id"), F.max("doc_id")).first()
        held = (self._read(commits, "entries", ENTRY).where((F.col("tokenizer") == self.version) & F.col("doc_id").between(first, last))
                .join(now.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id", *KEYS)
                .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs != 0"))
        removed = held.select("doc_id", *KEYS, (-F.col("docs")).alias("docs"), (-F.col("tokens")).alias("tokens"))
        return added.unionByName(removed).sortWithinPartitions("doc_id")

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, docs and tokens over all committed batches;
        groups whose documents are all gone are left out."""
        return (self._read(self._commits(), "totals", TOTAL).groupBy(*KEYS)
                .agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs != 0"))
