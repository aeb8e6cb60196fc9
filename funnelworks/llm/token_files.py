"""Compressed token files, written and read in parallel.

Token ids are compressed with a range asymmetric numeral system whose one
static frequency table comes from counts over the whole corpus.  Documents are
sorted by id and cut into blocks of whole documents; a block interleaves many
coder states, so numpy advances all of them at once, and needs nothing but the
table to be decoded.  The index lists every block's file, position and first
token as checkpoints, and a checksum guards its ids.

A block is: header (``HEADER``), null flags (one byte a document), document ids (64-bit), lengths (32-bit),
coder states (64-bit) and code words (32-bit), all little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_output_folder
from ..sources.tables import table_path
from .files import attempt_file, make_folder, open_to_read, open_to_write
from .tokens import token_ids, tokenizer_path, vocabulary_size

#: Magic, documents, tokens, coder states, code words, crc32 of the ids.
HEADER = struct.Struct("<8sIQIQI")
MAGIC = b"FWTOKEN1"

#: Frequencies sum to two to this power; a coder state stays at or above LOW.
BITS = 20
LOW = np.uint64(1 << 31)

#: Tokens after which a block ends with the document, and coder states of a large block.
BLOCK, LANES = 1 << 18, 1024

INDEX = "part int, block int, path string, position long, size long, first_token long, tokens long"


class Table:
    """Static frequencies for coding: every id counted at least once has one."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        total = 1 << BITS
        if len(ids) > total:
            raise ValueError(f"more than {total} different token ids")
        shares = np.maximum(1, np.floor(counts / max(counts.sum(), 1) * total)).astype(np.int64)
        order = np.argsort(-shares, kind="stable")
        excess = int(shares.sum()) - total
        if excess < 0 and len(ids):
            shares[order[0]] -= excess
        for k in order:  # the largest give what the smallest were lifted by
            if excess <= 0:
                break
            given = min(excess, int(shares[k]) // 2)
            shares[k] -= given
            excess -= given
        self.ids = ids.astype(np.uint32)
        self.shares = shares.astype(np.uint64)
        self.starts = (np.cumsum(shares) - shares).astype(np.uint64)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coder states and code words of ids; the last row is filled up with the table's first id."""
        lanes = max(1, min(LANES, len(ids) // 64))
        symbols = np.zeros(-(-len(ids) // lanes) * lanes, np.int64)
        symbols[:len(ids)] = np.searchsorted(self.ids, ids)
        share, start = self.shares[symbols].reshape(-1, lanes), self.starts[symbols].reshape(-1, lanes)
        state, words = np.full(lanes, LOW), []
        for f, c in zip(share[::-1], start[::-1]):
            full = state >= f << np.uint64(63 - BITS)
            words.append(state[full].astype(np.uint32))
            state = np.where(full, state >> np.uint64(32), state)
            whole = state // f
            state = (whole << np.uint64(BITS)) + (state - whole * f) + c
        return state, np.concatenate(words[::-1] or [np.zeros(0, np.uint32)])

    @cached_property
    def symbol_at(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids), dtype=np.uint32), self.shares.astype(np.int64))

    def decode(self, state: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        lanes, used = len(state), 0
        out = np.zeros((-(-n // lanes), lanes), np.uint32)
        for row in out:
            slot = state & np.uint64((1 << BITS) - 1)
            symbol = self.symbol_at[slot]
            row[:] = symbol
            state = self.shares[symbol] * (state >> np.uint64(BITS)) + slot - self.starts[symbol]
            low = np.flatnonzero(state < LOW)
            state[low] = state[low] << np.uint64(32) | words[used:used + len(low)]
            used += len(low)
        return self.ids[out.ravel()[:n]]


def write_block(table: Table, doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    joined = b"".join(ids)
    tokens = np.frombuffer(joined, "<u4")
    state, words = table.encode(tokens)
    return b"".join((
        HEADER.pack(MAGIC, len(doc_ids), len(tokens), len(state), len(words), zlib.crc32(joined)),
        bytes(d is None for d in doc_ids), np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array([len(i) // 4 for i in ids], "<u4").tobytes(), state.astype("<u8").tobytes(), words.astype("<u4").tobytes()))


def read_block(table: Table, data: bytes) -> tuple[list[int | None], list[bytes]]:
    """Document ids and their token ids; a damaged block is an error."""
    magic, docs, tokens, lanes, words, crc = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token block")
    parts, at = [], HEADER.size
    for kind, n in (("u1", docs), ("<i8", docs), ("<u4", docs), ("<u8", lanes), ("<u4", words)):
        parts.append(np.frombuffer(data, kind, n, at))
        at += parts[-1].nbytes
    missing, doc_ids, lengths, state, code = parts
    joined = table.decode(state.astype(np.uint64), code, tokens).astype("<u4").tobytes()
    if zlib.crc32(joined) != crc:
        raise ValueError("a token block's checksum differs")
    ends = np.cumsum(lengths, dtype=np.int64) * 4
    return ([None if m else int(d) for m, d in zip(missing, doc_ids)],
            [joined[e - 4 * int(n):e] for e, n in zip(ends, lengths)])


def count_ids(tokenised: DataFrame, kind: str) -> Table:
    """The shared table from counts over all rows; only one count per id of
    the vocabulary reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind))
            if len(found) > len(total):
                total = np.pad(total, (0, len(found) - len(total)))
            total[:len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    rows = tokenised.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.array(sorted(tuple(r) for r in rows), np.int64).reshape(-1, 2)
    return Table(counts[:, 0], counts[:, 1])


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> tuple[Table, DataFrame]:
    """Write every document's ids and ``end_id`` in ascending doc_id order
    (nulls first, repeated ids side by side) to new files under ``folder``;
    returns the shared table and the stored index of blocks.  A null or empty
    text is ``end_id`` alone; no documents give an empty index."""
    spark = documents.sparkSession
    # Until they are coded, ids take no more bytes than the vocabulary needs.
    width = 2 if vocabulary_size(tokenizer) <= 1 << 16 else 4
    kind, end = f"<u{width}", end_id.to_bytes(width, "little")
    token_ids(documents, tokenizer, F.col("doc_id").cast("long").alias("doc_id"), width=width).select(
        "doc_id", F.concat("ids", F.lit(end)).alias("ids")).write.option("compression", "zstd").parquet(f"{folder}/ids")
    tokenised = spark.read.parquet(f"{folder}/ids")
    table = count_ids(tokenised, kind)
    shared = spark.sparkContext.broadcast(table)
    files = make_folder(f"{folder}/files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path, index = TaskContext.get().partitionId(), attempt_file(files, ".tokens"), []
        position = first = waiting = 0
        doc_ids, ids = [], []
        with open_to_write(path) as out:
            def flush() -> None:
                nonlocal position, first, waiting
                data = write_block(shared.value, doc_ids, ids)
                out.write(data)
                index.append((part, len(index), path, position, len(data), first, waiting))
                position, first, waiting = position + len(data), first + waiting, 0
                doc_ids.clear()
                ids.clear()

            for batch in batches:
                for doc_id, found in zip(batch.column("doc_id"), batch.column("ids")):
                    doc_ids.append(doc_id.as_py())
                    ids.append(np.frombuffer(found.as_py(), kind).astype("<u4").tobytes())
                    waiting += len(ids[-1]) // 4
                    if waiting >= BLOCK:
                        flush()
            if ids:
                flush()
        kinds = (pa.int32(), pa.int32(), pa.string(), *[pa.int64()] * 4)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*index) if index else [()] * 7, kinds)],
                                         names=[c.split()[0] for c in INDEX.split(", ")])

    (tokenised.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, INDEX)
     .write.parquet(f"{folder}/index"))
    return table, spark.read.parquet(f"{folder}/index")


def read_token_files(table: Table, index: DataFrame) -> DataFrame:
    """doc_id, start (tokens of all documents before it) and ids of every
    stored document; blocks are decoded independently of each other."""
    shared = index.sparkSession.sparkContext.broadcast(table)
    # One row per file, so this running total stays as small as the list of files.
    files = index.groupBy("part").agg(F.sum("tokens").alias("n"))
    before = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    blocks = index.join(before, "part").select("path", "position", "size", (F.col("before") + F.col("first_token")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                with open_to_read(block["path"]) as file:
                    file.seek(block["position"])
                    doc_ids, ids = read_block(shared.value, file.read(block["size"]))
                lengths = np.array([len(i) // 4 for i in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(np.cumsum(lengths) - lengths + block["start"]),
                     pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])

    parts = index.sparkSession.sparkContext.defaultParallelism * 4
    return blocks.repartition(parts, "path", "position").mapInArrow(read, "doc_id long, start long, ids binary")


def run_token_files(spark, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to token files and digest what is read back."""
    documents = spark.read.parquet(table_path(root, "documents"))
    stored = read_token_files(*write_token_files(documents, tokenizer or tokenizer_path(),
                                                 new_output_folder(spark, "token-files")))
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))
