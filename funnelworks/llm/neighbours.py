"""Nearest neighbours of vectors through a neighbour graph.

Equal vectors are one node.  NN-descent improves a first graph, made from
groups that random cuts leave together, by one observation: a neighbour's
neighbour is likely a neighbour.  Each round brings every node's neighbours
and those it is a neighbour of together, compares them, and keeps the nearest
for each.  A query then walks the graph greedily: the nearest nodes found are
replaced by nearer ones among their neighbours until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import adopt_checkpoint_setting
from ..sources.tables import table_path

#: Neighbours kept per node, nodes kept per query on its walk, and results per query.
DEGREE, WIDTH, NEAREST = 24, 120, 10

#: Rows cut up together for the first graph, those left in a group, and the number of such cuts.
CHUNK, GROUP, CUTS = 16_384, 48, 4


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float32)


def _distances(x: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a small group; infinite to themselves."""
    square = (x * x).sum(1)
    found = np.maximum(square[:, None] + square - 2 * x @ x.T, 0)
    np.fill_diagonal(found, np.inf)
    return found


def _edges(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    u, v, d = (np.concatenate(x) for x in zip(*rows)) if rows else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.float32),)
    return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v), pa.array(d.astype(np.float32))], names=["u", "v", "d"])


def _first_edges(seed: int):
    """Nearest nodes within groups that random cuts of a chunk leave."""
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def joined(rng: np.random.Generator) -> pa.RecordBatch:
            node, x = (np.concatenate(a) for a in zip(*waiting))
            parts, out = [np.arange(len(node))], []
            while parts:
                part = parts.pop()
                if len(part) > GROUP:
                    a, b = x[rng.choice(part, 2, replace=False)]
                    order = np.argsort(x[part] @ (a - b), kind="stable")
                    parts += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
                elif len(part) > 1:
                    d = _distances(x[part])
                    k = min(DEGREE, len(part) - 1)
                    near = np.argpartition(d, k - 1, axis=1)[:, :k]
                    out.append((np.repeat(node[part], k), node[part[near]].ravel(), np.take_along_axis(d, near, 1).ravel()))
            return _edges(out)

        rng = np.random.default_rng(seed)
        for batch in batches:
            waiting.append((batch.column("node").to_numpy(), _matrix(batch.column("vector"))))
            if sum(len(w[0]) for w in waiting) >= CHUNK:
                yield joined(rng)
                waiting = []
        if waiting:
            yield joined(rng)
    return edges


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within each node's list that are nearer than the worst neighbour
    of either; a row per node, with its list's ids, limits and vectors."""
    for batch in batches:
        out = []
        for near in batch.column("near"):
            node, limit, x = near.values.field("node").to_numpy(), near.values.field("worst").to_numpy(), _matrix(near.values.field("vector"))
            d = _distances(x)
            a, b = np.nonzero(d < limit[:, None])
            out.append((node[a], node[b], d[a, b]))
        yield _edges(out)


def _nearest(edges: DataFrame, of: str, n: int) -> DataFrame:
    """The ``n`` nearest rows for each value of ``of``."""
    place = F.row_number().over(Window.partitionBy(of).orderBy("d", "u", "v"))
    return edges.withColumn("place", place).where(F.col("place") <= n).drop("place")


def _direction(turn: float) -> Column:
    """A vector's length along a direction that ``turn`` picks."""
    return F.aggregate(F.transform("vector", lambda x, i: x * F.sin((i + 1) * turn)), F.lit(0.0), lambda a, x: a + x)


def neighbour_graph(nodes: DataFrame, settled: float = 0.02) -> DataFrame:
    """u, v and d (squared distance): about the ``DEGREE`` nearest nodes of
    each node (node, vector).  Rounds go on until one renews less than
    ``settled`` of all edges."""
    first = None
    for cut in range(CUTS):
        # A different direction deals out the chunks each time.
        found = nodes.withColumn("key", _direction(12.9898 + 7.233 * cut)).repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
            _first_edges(cut), "u long, v long, d float")
        first = found if first is None else first.unionByName(found)
    merged = lambda edges: _nearest(edges.repartition("u").groupBy("u", "v").agg(F.min("d").alias("d")), "u", DEGREE)
    graph = merged(first).checkpoint()
    while True:
        worst = graph.groupBy("u").agg(F.max("d").alias("worst")).withColumnRenamed("u", "node")
        known = nodes.join(worst, "node")
        back = _nearest(graph, "v", DEGREE)
        lists = (graph.select(F.col("u").alias("at"), F.col("v").alias("node"))
                 .unionByName(back.select(F.col("v").alias("at"), F.col("u").alias("node"))).distinct()
                 .join(known, "node").groupBy("at").agg(F.collect_list(F.struct("node", "worst", "vector")).alias("near")))
        better = merged(graph.unionByName(lists.select("near").mapInArrow(_compare, "u long, v long, d float"))).checkpoint()
        total, renewed = better.join(graph.select("u", "v", F.lit(0).alias("old")), ["u", "v"], "left").agg(
            F.count(F.lit(1)), F.count_if(F.col("old").isNull())).first()
        graph = better
        if renewed <= settled * total:
            return graph


def _distance(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), F.lit(2.0))),
                              F.lit(0.0), lambda total, x: total + x))


def walk(graph: DataFrame, nodes: DataFrame, starts: DataFrame) -> DataFrame:
    """start, node and d (distance): the ``WIDTH`` nearest nodes that a greedy
    walk from each start (a node) meets."""
    own = starts.join(nodes, F.col("start") == F.col("node")).select("start", F.col("vector").alias("own"))
    # A node that is near to very many others leads to the nearest of them only.
    links = (graph.select(F.col("u").alias("node"), F.col("v").alias("next"))
             .unionByName(_nearest(graph, "v", DEGREE).select(F.col("v").alias("node"), F.col("u").alias("next"))).distinct().checkpoint())
    found = starts.select("start", F.col("start").alias("node"), F.lit(0.0).alias("d"), F.lit(True).alias("open")).checkpoint()
    while True:
        reached = (found.where("open").join(links, "node").select("start", F.col("next").alias("node")).distinct()
                   .join(found.select("start", "node"), ["start", "node"], "left_anti"))
        measured = reached.join(nodes, "node").join(own, "start").select(
            "start", "node", _distance(F.col("vector"), F.col("own")).alias("d"), F.lit(True).alias("open"))
        place = F.row_number().over(Window.partitionBy("start").orderBy("d", "node"))
        found = (found.withColumn("open", F.lit(False)).unionByName(measured).withColumn("place", place)
                 .where(F.col("place") <= WIDTH).drop("place").checkpoint())
        if found.where("open").isEmpty():
            return found.select("start", "node", "d")


def nearest_vectors(embeddings: DataFrame, queries: Column) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (Euclidean distance): the ten
    nearest other rows of each row of embeddings that ``queries`` selects,
    ties to the smaller vec_id.

    Vectors that are null or zero, hold a null or a component that is not
    finite, or differ in length from most take no part, nor do rows without an
    id.  Rows that repeat id and vector count once.
    """
    adopt_checkpoint_setting(embeddings.sparkSession)
    usable = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = usable.where(F.size("vector") == (length["n"] if length else 0)).distinct()
    # Of equal vectors, a query needs the ten smallest ids beside its own.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = (rows.withColumn("place", place).where(F.col("place") <= NEAREST + 1).groupBy("vector")
             .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("node", F.col("ids")[0]).checkpoint())
    asked = rows.where(queries).join(nodes, "vector").select(F.col("vec_id").alias("query_id"), F.col("node").alias("start")).checkpoint()
    vectors = nodes.select("node", "vector")
    found = walk(neighbour_graph(vectors), vectors, asked.select("start").distinct())
    listed = (_nearest(found.select(F.col("start").alias("u"), F.col("node").alias("v"), "d"), "u", NEAREST + 1)
              .join(nodes.select(F.col("node").alias("v"), "ids"), "v").groupBy("u")
              .agg(F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct(F.col("d").alias("score"), i.alias("vec_id"))))).alias("near")))
    ranked = F.slice(F.array_sort(F.filter("near", lambda x: x["vec_id"] != F.col("query_id"))), 1, NEAREST)
    return (asked.join(listed, F.col("start") == F.col("u")).select("query_id", F.posexplode(ranked).alias("rank", "x"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", "x.score"))


def run_nearest_vectors(spark, root: str) -> DataFrame:
    """The nearest vectors of every hundredth one."""
    return nearest_vectors(spark.read.parquet(table_path(root, "embeddings")), F.col("vec_id") % 100 == 0)
