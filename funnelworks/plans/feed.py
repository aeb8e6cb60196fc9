"""The whole change feed, applied to the stored tables, restartable.

The feed is cut into *epochs* of consecutive seq numbers (``seq //
epoch_width``).  Each epoch's requests have the outcome they would have one at
a time (see ``replay``), so the result is the same for every width.  An epoch
writes the rows its requests touched, as they were and as they are, and its
decisions; only then is a commit marker written.  The tables are put together
once, when they are asked for, from the stored rows and the latest version of
the touched ones.  A restarted run reads the plan and the committed epochs and
continues with the next one, so no request is applied twice or skipped; an
epoch interrupted before its marker is computed again into a fresh folder.

Ids are never given twice, and codes go on with the ids.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import BUSINESS_TABLES, columns
from ..sources.tables import load_tables
from ..sources.writes import write_parquet_all
from .replay import DECISION, EVENT, Outcome, at_once, first_starts, merged, replay
from .requests import prepared_requests, unique_requests


def apply_epoch(tables: dict[str, DataFrame], requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """New tables and per-request decisions for one batch of prepared requests."""
    done = replay(tables, requests)
    return ({n: merged(tables[n], [(done.before[n], done.after[n])] if n in done.after else []) for n in BUSINESS_TABLES}
            | {n: t for n, t in tables.items() if n not in BUSINESS_TABLES}, done.decisions)


class FeedRun:
    """One restartable application of the feed into ``folder``.

    ``follow`` may make a further table of each epoch's events and the tables
    before it; ``followed`` reads all of them.
    """

    def __init__(self, spark: SparkSession, folder: str,
                 follow: Callable[[DataFrame, dict[str, DataFrame]], DataFrame] | None = None):
        self.spark, self.follow = spark, follow
        self.folder = folder.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def plan(self, requests: DataFrame, epoch_width: int | None) -> int:
        """The epoch width, fixed by the first run and reused on restart.

        Every epoch reads the tables anew.  So without a given width the first
        run takes all its requests as one epoch, however many they are.
        """
        path = f"{self.folder}/_plan"
        if not self.exists(path):
            if epoch_width is None:
                epoch_width = (requests.agg(F.max("seq")).first()[0] or 0) + 1
            self.spark.createDataFrame([(int(epoch_width),)], "epoch_width long").write.parquet(path)
        return int(self.spark.read.parquet(path).first()[0])

    def committed(self) -> list[int]:
        base = f"{self.folder}/_committed"
        if not self.exists(base):
            return []
        return sorted(int(str(s.getPath().getName()).split("=")[1]) for s in self._fs.listStatus(self._path(base))
                      if str(s.getPath().getName()).startswith("epoch="))

    def commit(self, epoch: int) -> None:
        self._fs.create(self._path(f"{self.folder}/_committed/epoch={epoch}"), False).close()

    def epoch_folder(self, epoch: int, attempt: int) -> str:
        return f"{self.folder}/epoch={epoch}/attempt={attempt}"

    def _attempt(self, epoch: int) -> int:
        base = f"{self.folder}/epoch={epoch}"
        if not self.exists(base):
            return 0
        return len(self._fs.listStatus(self._path(base)))

    def _finished(self, epoch: int) -> str:
        """Folder of the epoch's attempt that completed."""
        found = self._fs.listStatus(self._path(f"{self.folder}/epoch={epoch}"))
        done = sorted(str(s.getPath().getName()) for s in found if self.exists(
            f"{self.folder}/epoch={epoch}/{s.getPath().getName()}/_SUCCESS_EPOCH"))
        return f"{self.folder}/epoch={epoch}/{done[-1]}"

    def _part(self, epoch: int, name: str) -> DataFrame | None:
        path = f"{self._finished(epoch)}/{name}"
        return self.spark.read.parquet(path) if self.exists(path) else None

    def tables_after(self, epoch: int, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Every table as it is after ``epoch``."""
        epochs = [e for e in self.committed() if e <= epoch]

        def one(name: str) -> DataFrame:
            pairs = [(self._part(e, f"before/{name}"), self._part(e, f"after/{name}")) for e in epochs]
            return merged(stored[name].select(*columns(name)), [p for p in pairs if p[0] is not None])

        return dict(zip(BUSINESS_TABLES, at_once(one, list(BUSINESS_TABLES))))

    def run(self, stored: dict[str, DataFrame], feed: DataFrame, epoch_width: int | None = None,
            stop_after: int | None = None) -> bool:
        """Apply the remaining epochs; True once the whole feed is applied.

        ``stop_after`` ends the run after that many new epochs, as a stop
        would (used to exercise restarts).
        """
        width = self.plan(feed, epoch_width)
        requests = unique_requests(feed).withColumn("__epoch", (F.col("seq") / F.lit(width)).cast("long"))
        epochs = [r[0] for r in requests.select("__epoch").distinct().orderBy("__epoch").collect()]
        done = self.committed()
        last = done[-1] if done else None
        starts = self._starts(done[-1]) if done else first_starts(stored)
        applied = 0
        for epoch in epochs:
            if epoch in done:
                continue
            if stop_after is not None and applied >= stop_after:
                return False
            tables = dict(stored) | ({} if last is None else self.tables_after(last, stored))
            batch = prepared_requests(requests.where(F.col("seq").between(
                epoch * width, (epoch + 1) * width - 1)).drop("__epoch")).drop("body").checkpoint()
            outcome = replay(tables, batch, starts, stored["lead_products"])
            out = self.epoch_folder(epoch, self._attempt(epoch))
            outputs = self._outputs(outcome)
            if self.follow:
                outcome.events = outcome.events.checkpoint()
                outputs |= {"events": outcome.events, "followed": self.follow(outcome.events, tables)}
            write_parquet_all(outputs, out)
            self._fs.create(self._path(f"{out}/_SUCCESS_EPOCH"), False).close()
            self.commit(epoch)
            last, starts = epoch, outcome.starts
            applied += 1
        return True

    def _outputs(self, outcome: Outcome) -> dict[str, DataFrame]:
        starts = [(name, *start) for name, start in outcome.starts.items()]
        return ({"decisions": outcome.decisions, "events": outcome.events,
                 "starts": self.spark.createDataFrame(starts, "name string, id long, code long")}
                | {f"before/{n}": rows for n, rows in outcome.before.items()}
                | {f"after/{n}": rows for n, rows in outcome.after.items()})

    def _starts(self, epoch: int) -> dict[str, tuple[int, int]]:
        return {r.name: (r.id, r.code) for r in self._part(epoch, "starts").collect()}

    def _all(self, name: str, schema: str) -> DataFrame:
        return reduce(DataFrame.unionByName, (self._part(e, name) for e in self.committed()), self.spark.createDataFrame([], schema))

    def events(self) -> DataFrame:
        """What every accepted request did to rows (see ``history``)."""
        return self._all("events", EVENT)

    def followed(self, schema: str) -> DataFrame:
        return self._all("followed", schema)

    def decisions(self) -> DataFrame:
        return self._all("decisions", DECISION)

    def final_tables(self, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
        done = self.committed()
        return self.tables_after(done[-1], stored) if done else dict(stored)


def feed_summary(decisions: DataFrame) -> DataFrame:
    """Per entity and operation: requests, accepted and rejected."""
    return decisions.groupBy("entity", "op").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"))


def table_fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and an order-independent content hash per table."""
    out = None
    for name in BUSINESS_TABLES:
        df = tables[name]
        # The hash passes over nulls, so each value is followed by whether it is one.
        row_hash = F.xxhash64(*[x for c in columns(name) for x in (F.col(c), F.col(c).isNull())])
        fp = df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(row_hash.cast("decimal(38,0)")), F.lit(0))
                    .cast("string").alias("content_hash")).select(F.lit(name).alias("table_name"), "row_count", "content_hash")
        out = fp if out is None else out.unionByName(fp)
    return out


# --- jobs over stored tables ----------------------------------------------

def run_apply_change_feed(spark, root, epoch_width: int | None = None):
    from ..session import new_output_folder
    t = load_tables(spark, root)
    run = FeedRun(spark, new_output_folder(spark, "change-feed"))
    run.run({n: t[n] for n in BUSINESS_TABLES}, t.change_requests, epoch_width)
    return feed_summary(run.decisions())


def run_table_fingerprints(spark, root):
    """Row count and content hash of every stored business table."""
    return table_fingerprints(load_tables(spark, root))


def run_feed_decisions(spark, root, epoch_width: int | None = None):
    """Per request of the whole feed: entity, op, accepted and reject reason."""
    from ..session import new_output_folder
    t = load_tables(spark, root)
    run = FeedRun(spark, new_output_folder(spark, "change-feed"))
    run.run({n: t[n] for n in BUSINESS_TABLES}, t.change_requests, epoch_width)
    return run.decisions()


def run_resume_change_feed_after_stop(spark, root):
    """Stops after the first epoch, restarts from the commit markers, and
    returns the final tables' fingerprints next to those of an
    uninterrupted run (``matches`` is true when they agree)."""
    from ..session import new_output_folder
    t = load_tables(spark, root)
    stored = {n: t[n] for n in BUSINESS_TABLES}
    top = t.change_requests.agg(F.max("seq")).first()[0] or 0
    width = max(1, (int(top) + 2) // 2)
    stopped = FeedRun(spark, new_output_folder(spark, "change-feed-resumed"))
    stopped.run(stored, t.change_requests, width, stop_after=1)
    stopped.run(stored, t.change_requests, width)
    straight = FeedRun(spark, new_output_folder(spark, "change-feed-straight"))
    straight.run(stored, t.change_requests, width)
    a = table_fingerprints(stopped.final_tables(stored)).toDF("table_name", "rows", "fingerprint")
    b = table_fingerprints(straight.final_tables(stored)).select(
        F.col("table_name").alias("__t"), F.col("row_count").alias("straight_rows"),
        F.col("content_hash").alias("straight_fingerprint"))
    return (a.join(b, F.col("table_name") == F.col("__t")).drop("__t")
            .withColumn("matches", (F.col("rows") == F.col("straight_rows"))
                        & (F.col("fingerprint") == F.col("straight_fingerprint"))))
