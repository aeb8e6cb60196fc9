"""The trie of conversations that begin alike: what a prefix cache would share.

A node stands for a sequence of first turns, and its members are the
conversations that begin with it.  In sorted order a node's members stand side
by side, so everything about a node is a sum over neighbouring rows, and each
row adds to it by what it shares with the row before.

Conversations are dealt out to sorted ranges by the ids (hashes) of all their
turns and their own id, so even a third of all conversations being equal spread
over many tasks.  A task sorts its range as a matrix of turn ids, one band of
columns at a time.  Only nodes on the way to a range's first or last row can
reach into other ranges; these few are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import adopt_checkpoint_setting

BLANKS = " \t\n\x0b\f\r"
#: Turns whose ids stand in one matrix.
BAND = 32

NODE = ("path binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string, is_open boolean, range int, ends binary")
NO_ENDS = hashlib.sha256().hexdigest()


def _turn_id(role: Column, text: Column) -> Column:
    """Two numbers of 63 bits each; negative ones are free to mean "no turn"."""
    return F.array(*(F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.length(role), role, text), 1) for salt in (1, 2)))


def _word_count(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, f"[{BLANKS}]+"))).cast("long")


def _conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, ids (two per turn) and words (per turn)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn"), _turn_id(role, text).alias("id"), _word_count(text).alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.flatten("t.id").alias("ids"), F.col("t.words").alias("words"))


def _shared_at_edges(ranged: DataFrame) -> dict[int, tuple[int, int]]:
    """Per range, how many turns its first row shares with the row before and
    its last row with the row after; -1 where there is none.  One small row
    per range reaches the driver."""
    row = F.struct("ids", "conv_id")
    edges = ranged.groupBy("range").agg(F.min(row)["ids"].alias("first"), F.max(row)["ids"].alias("last"))
    # The window spans one row per range.
    pairs = edges.select("range", "last", F.lead("first").over(Window.orderBy("range")).alias("next"))
    differs = F.array_position(F.zip_with("last", "next", lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    turns = F.floor(F.when(differs > 0, differs - 1).otherwise(F.size("last")) / 2)
    found = pairs.select("range", F.when(F.col("next").isNull(), -1).otherwise(turns).alias("shared")).orderBy("range").collect()
    return {r["range"]: (before, r["shared"]) for r, before in zip(found, [-1, *(r["shared"] for r in found)])}


class Range:
    """The sorted conversations of one range."""

    def __init__(self, conv: np.ndarray, ids: np.ndarray, words: np.ndarray, lengths: np.ndarray,
                 before: int, after: int):
        starts = np.cumsum(lengths) - lengths
        self.ids, order = ids.reshape(-1, 2), np.argsort(conv, kind="stable")
        longest = int(lengths.max(initial=0))
        # Later turns count less, so they are sorted first; rows without turns in a band come before the others.
        for band in range((longest - 1) // BAND * BAND if longest else -1, -1, -BAND):
            reaching = lengths[order] > band
            some = order[reaching]
            matrix = self._matrix(starts[some], lengths[some], band)
            order = np.concatenate((order[~reaching], some[np.lexsort(matrix.reshape(len(some), -1).T[::-1])]))
        self.conv, self.lengths, self.starts = conv[order], lengths[order], starts[order]
        self.shared = np.zeros(len(order), np.int64)
        same = np.arange(1, len(order))  # rows that agree with the row before in all bands so far
        for band in range(0, longest, BAND):
            same = same[np.minimum(self.lengths[same], self.lengths[same - 1]) > band]
            here, last = (self._matrix(self.starts[k], self.lengths[k], band) for k in (same, same - 1))
            changed = np.logical_or.accumulate((here != last).any(axis=2) | (here[:, :, 0] < 0), axis=1)
            agree = BAND - changed.sum(axis=1)
            self.shared[same] += agree
            same = same[agree == BAND]
        self.shared[0] = before
        self.shared_after = np.append(self.shared[1:], after)
        self.totals = np.concatenate(([0], np.cumsum(words)))  # words before each turn, in stored order

    def _matrix(self, starts: np.ndarray, lengths: np.ndarray, band: int) -> np.ndarray:
        """Turn ids of a band, padded with -1: rows x turns x 2."""
        turn = band + np.arange(BAND)
        there = turn < lengths[:, None]
        matrix = np.full((len(starts), BAND, 2), -1)
        matrix[there] = self.ids[(starts[:, None] + turn)[there]]
        return matrix

    def words_until(self, rows: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Words in the first ``turns`` turns of ``rows``."""
        return self.totals[self.starts[rows] + turns] - self.totals[self.starts[rows]]

    def nodes(self) -> Iterator[dict[str, list | np.ndarray]]:
        """Columns of the nodes of each depth.  Of an open node, one that other
        ranges hold too, the sums cover this range alone."""
        rows = np.arange(len(self.conv))
        total = self.words_until(rows, self.lengths)
        new_words = total - self.words_until(rows, np.maximum(self.shared, 0))
        is_leaf = self.shared_after < self.lengths
        # Of each row's node one turn higher: its path, smallest member and whether it is open.
        path, smallest, is_open = [b""], np.array([-1]), np.array([True])
        node = np.zeros(len(rows), np.int64)
        for depth in range(int(self.lengths.max()) + 1):
            reaching = self.lengths[rows] >= depth
            rows, node = rows[reaching], node[reaching]
            begins = self.shared[rows] < depth
            heads = np.flatnonzero(begins | (rows == 0))
            sizes = np.diff(heads, append=len(rows))
            parents = node[heads]
            parent_conv = [None if is_open[p] else int(smallest[p]) for p in parents]
            parent_path = [path[p] for p in parents]
            turn = self.ids[self.starts[rows[heads]] + depth - 1] if depth else np.zeros((1, 2), np.int64)
            path = [hashlib.blake2b(p + t.tobytes(), digest_size=16).digest() for p, t in zip(parent_path, turn)]
            is_open = ~begins[heads] | (self.shared_after[rows[heads + sizes - 1]] >= depth)
            smallest = np.minimum.reduceat(self.conv[rows], heads)
            # Every member repeats the node's words and all below it; each node that begins here is paid for once.
            below = total[rows] - self.words_until(rows, np.full(len(rows), max(depth - 1, 0)))
            saved = below - np.where(begins, below, new_words[rows])
            child = (self.lengths[rows] > depth) & (self.shared[rows] <= depth)
            # Members that end at a node come before those that go on, in ascending order.
            ending = np.add.reduceat((self.lengths[rows] == depth).astype(np.int64), heads)
            ends = [",".join(map(str, self.conv[rows[h:h + n]].tolist())).encode() if n else b"" for h, n in zip(heads, ending)]
            yield {"path": path, "parent": parent_path, "depth": np.full(len(heads), depth), "conv_id": smallest,
                   "parent_conv_id": parent_conv, "n_convs": sizes, "n_children": np.add.reduceat(child.astype(np.int64), heads),
                   "n_leaves": np.add.reduceat(is_leaf[rows].astype(np.int64), heads), "saved_tokens": np.add.reduceat(saved, heads),
                   "ends_sha256": [hashlib.sha256(e).hexdigest() if e else NO_ENDS for e in ends], "is_open": is_open,
                   "ends": [e if o and e else None for e, o in zip(ends, is_open)]}
            node = np.repeat(np.arange(len(heads)), sizes)


def _range_nodes(ranged: DataFrame) -> DataFrame:
    edges = _shared_at_edges(ranged)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found).combine_chunks()
        conv, ids, words, place = (table.column(c).chunk(0) for c in ("conv_id", "ids", "words", "range"))
        lengths = np.diff(words.offsets.to_numpy())
        number = place[0].as_py()
        rows = Range(conv.to_numpy(), ids.flatten().to_numpy(), words.flatten().to_numpy(), lengths, *edges[number])
        kinds = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
        for nodes in rows.nodes():
            nodes["range"] = np.full(len(nodes["path"]), number)
            columns = {name: pa.array(nodes[name], kinds[kind]) for name, kind in (c.split() for c in NODE.split(", "))}
            yield pa.RecordBatch.from_pydict(columns)

    return ranged.mapInArrow(build, NODE)


def _hash_ends(pieces: DataFrame) -> DataFrame:
    """path and ends_sha256 of nodes whose members end in several ranges; the
    lists stream through one at a time."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = state = None
        for batch in batches:
            done = []
            for piece in batch.to_pylist():
                if piece["path"] != path:
                    if path is not None:
                        done.append((path, state.hexdigest()))
                    path, state = piece["path"], hashlib.sha256(piece["ends"])
                else:
                    state.update(b"," + piece["ends"])
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                             names=["path", "ends_sha256"])
        if path is not None:
            yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([state.hexdigest()])], names=["path", "ends_sha256"])

    return (pieces.select("path", "range", "ends").repartition("path").sortWithinPartitions("path", "range")
            .mapInArrow(digest, "path binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of conversations.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name
    further conv_ids, which then count as conversations without turns.  Turns
    stand in ascending order, null first, equal ones in a fixed order of their
    own; a repeated row is a repeated turn.  A null role or text is empty, and
    turns without a conv_id are left out.  Without conversations there are no
    nodes.

    Per node: conv_id, its smallest member; depth, its number of turns;
    parent_conv_id, the parent's conv_id (null for the root); n_convs, its
    members; n_children; n_leaves, nodes without children among it and all
    below; saved_tokens, the words that need not be read again if each node's
    last turn is read once for all members, summed over it and all below; and
    ends_sha256 of the members without further turns, ascending and joined by
    commas.
    """
    adopt_checkpoint_setting(turns.sparkSession)
    ranged = (_conversations(turns, conversations).repartitionByRange("ids", "conv_id")
              .withColumn("range", F.spark_partition_id()).checkpoint())
    nodes = _range_nodes(ranged).checkpoint()
    opened = nodes.where("is_open")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = opened.groupBy("path").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"),
                                        F.min("conv_id").alias("conv_id"), *sums)
    ends = _hash_ends(opened.where("ends IS NOT NULL"))
    joined = joined.join(ends, "path", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).checkpoint()
    whole = nodes.where("NOT is_open").select(*joined.columns, "parent_conv_id").unionByName(
        joined.withColumn("parent_conv_id", F.lit(None).cast("long")))
    # Only parents that several ranges share are still unknown.
    known = joined.select(F.col("path").alias("__path"), F.col("conv_id").alias("__conv"))
    return whole.join(known, F.when(F.col("parent_conv_id").isNull(), F.col("parent")) == F.col("__path"), "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "__conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", "ends_sha256")
