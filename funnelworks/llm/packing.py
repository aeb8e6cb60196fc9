"""Packing documents into training sequences of a fixed length.

Documents keep their stored order.  Each task reads its rows as one stream of
tokens and chooses where sequences end by dynamic programming: an end may lie
after a document, after a sentence or, where neither comes for long, inside
one, and the plan with the least padding plus penalties for cut documents
wins.  A monotone queue holds the best start of a sequence ending at each
place, so the work is linear in the number of places.  No row is shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .tokens import TextEncoder, read_tokenizer, tokenizer_path

#: Penalties in padding tokens: for a sequence at all, for one that ends inside
#: a document after a sentence, and for one that ends inside a sentence.
SEQUENCE, AFTER_SENTENCE, IN_SENTENCE = 8, 4, 64

PIECES = ("doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def choose_ends(places: np.ndarray, penalties: np.ndarray, size: int, unpadded: tuple[int, ...]) -> list[int]:
    """The sequence ends, out of ascending ``places`` no further than ``size``
    apart, that cost least; the last place always ends one.

    A sequence costs the tokens missing to ``size``, or none at a length in
    ``unpadded``, plus its end's penalty.
    """
    at, extra = places.tolist(), penalties.tolist()
    best, origin, index = {0: 0}, {0: 0}, {0: 0}
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # cost + place, place: rising cost, rising place
    for place, penalty in zip(at, extra):
        while queue[0][1] < place - size:
            queue.popleft()
        cost, start = queue[0][0] + size - place, queue[0][1]
        for length in unpadded:
            other = best.get(place - length)
            if other is not None and other < cost:
                cost, start = other, place - length
        cost += penalty + SEQUENCE
        best[place], origin[place] = cost, start
        while queue and queue[-1][0] >= cost + place:
            queue.pop()
        queue.append((cost + place, place))
    ends, place = [], at[-1]
    while place:
        ends.append(place)
        place = origin[place]
    return ends[::-1]


def _places(ids: np.ndarray, doc_ends: np.ndarray, is_stop: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where sequences may end, with penalties."""
    penalties = np.full(len(ids) + 1, -1, np.int16)
    penalties[1:][is_stop[np.minimum(ids, len(is_stop) - 1)]] = AFTER_SENTENCE
    penalties[doc_ends] = 0
    soft = np.flatnonzero(penalties >= 0)
    gaps, step = np.diff(soft, prepend=0), max(1, size // 8)
    for k in np.flatnonzero(gaps > step):
        penalties[soft[k] - gaps[k] + step:soft[k]:step] = IN_SENTENCE
    places = np.flatnonzero(penalties >= 0)
    return places, penalties[places]


class _Stream:
    """Documents not yet packed: the last may have begun in earlier sequences."""

    def __init__(self, size: int, stops: np.ndarray, first_sequence: int):
        self.size, self.stops, self.sequence = size, stops, first_sequence
        self.unpadded = tuple(size >> k for k in (1, 2, 3) if size == size >> k << k) if size & (size - 1) == 0 else ()
        self.docs: list[tuple[int | None, int, bytes, int]] = []  # id, tokens packed before, the rest, all tokens
        self.waiting = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, 0, ids, len(ids) // 4))
        self.waiting += len(ids) // 4

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of the sequences that are settled; all when ``last``."""
        if not self.docs:
            return
        ids = np.frombuffer(b"".join(d[2] for d in self.docs), "<u4")
        doc_ends = np.cumsum([len(d[2]) // 4 for d in self.docs])
        ends = choose_ends(*_places(ids, doc_ends, self.stops, self.size), self.size, self.unpadded)
        if not last:
            ends = ends[:len(ends) * 3 // 4]
        begin, k, rest = 0, 0, list(self.docs)
        for end in ends:
            place = begin
            while place < end:
                doc_id, before, left, total = rest[k]
                take = min(end - place, len(left) // 4)
                yield doc_id, before, left[:4 * take], total, self.sequence, place - begin
                rest[k] = (doc_id, before + take, left[4 * take:], total)
                place += take
                k += take == len(left) // 4
            self.sequence += 1
            begin = end
        self.docs, self.waiting = rest[k:], len(ids) - begin


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Sequences of at most ``size`` tokens, a row per piece of a document:
    doc_id, start (its document's tokens before it), ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset (its place there).

    Every document is its text's ids and ``end_id``; a null or empty text is
    the latter alone.  Rows are packed one by one, so repeated rows and null
    ids stay apart.  Other columns are not read.
    """
    spec = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder.shared(spec.value), end_id.to_bytes(4, "little")
        marks = np.frombuffer(b"".join(encoder([".", "!", "?"])), "<u4")
        stops = np.zeros(marks.max() + 2, bool)
        stops[marks] = True
        stream = _Stream(size, stops, TaskContext.get().partitionId() << 33)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
                            ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

        def settled(last: bool) -> pa.RecordBatch:
            rows = list(stream.pack(last))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * 6, schema)], schema=schema)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id"), encoder(batch.column("text"))):
                stream.add(doc_id.as_py(), ids + end)
                if stream.waiting >= 64 * size:
                    yield settled(False)
        yield settled(True)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                            ).mapInArrow(pack, PIECES)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with length and crc32 of their ids instead of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_packing(spark, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    documents = spark.read.parquet(table_path(root, "documents"))
    return piece_digests(pack_documents(documents, tokenizer or tokenizer_path()))
