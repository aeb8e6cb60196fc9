"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints within three bits meet in the middle: leave out a third of the
bits that holds a difference, and at most two remain, one for either side to
flip.  So every different fingerprint is sent, with the first third left out,
under its other bits as they are and with any one of them flipped.  Only pairs
with all three differences in the other two thirds miss each other there.  One
of these thirds holds at most one of them; with the other left out, the side
that has this bit clears it.  Rows that meet under a key are compared in full.
Where very many different
fingerprints share a key, they are not compared in pairs: equal and
neighbouring values of the bits left out are linked through one member each,
which links the same documents with work in proportion to the members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import new_output_folder
from ..sources.tables import table_path

#: The widths of the three parts of a fingerprint, lowest bits first, and the bit where each ends.
PARTS = ((22, 22), (21, 43), (21, 64))

#: For each part that is left out, the bits among the others (as ``_turned`` numbers them) that are flipped.
FLIPPED = (range(42), range(21), range(22, 43))

#: Fingerprints of one key that are still compared pair by pair.
PAIRED = 32

_U = np.uint64


def fingerprint(text: bytes, shingle: int = 3, chunk: int = 1 << 16) -> int:
    """Bit k is set if over half of the hashes of the text's word shingles
    have it; zero without words.  A-Z count as a-z."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    total, left = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    n = left
    while left:
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8", min(left, chunk))
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        left -= len(hashes)
    return int(np.packbits(2 * total > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of every whole text; a
    null text has no words."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
                            ).mapInArrow(of, "doc_id long, fingerprint long")


def _turned(own: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray]:
    """The bits of a part, and the other bits."""
    width, end = PARTS[part]
    turned = own if end == 64 else own >> _U(end) | own << _U(64 - end)
    return turned >> _U(64 - width), turned & _U((1 << 64 - width) - 1)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint under its keys: the bits outside a part, at most one
    of them flipped, with the part's number on top.  Without the first part all
    flips count, else only those that clear a bit."""
    for batch in batches:
        for at in range(0, len(batch), 8192):
            own = batch.column("fingerprint").slice(at, 8192).to_numpy().view(_U)
            for part, flipped in enumerate(FLIPPED):
                rest = _turned(own, part)[1][:, None]
                keys = rest ^ np.array([0, *(1 << b for b in flipped)], _U)
                sent = (keys <= rest) | (part == 0)
                yield pa.RecordBatch.from_arrays([pa.array(x[sent].view(np.int64)) for x in (
                    keys | _U(part << 62), np.broadcast_to(own[:, None], keys.shape))], names=["key", "fingerprint"])


def _linked_by_values(key: int, own: np.ndarray) -> np.ndarray:
    """Links within three bits that join the members of one key as all pairs
    would that this key is there to bring together."""
    part = key >> 62
    width = PARTS[part][0]
    bits = [_U(1 << b) for b in range(width)]
    values, others = _turned(own, part)

    def find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return known[at] == wanted, at

    # Equal values: the rest differs in two bits at most.  Values one bit apart: three at most.
    known, first, same = np.unique(values, return_index=True, return_inverse=True)
    links = [(own, own[first[same]])]
    for bit in bits:
        there, at = find(known, known ^ bit)
        links.append((own[first[there]], own[first[at[there]]]))
    exact = own[others == _U(key & (1 << 64 - width) - 1)]
    if len(exact):
        alone = _turned(exact, part)[0]
        middle, origin = np.unique(np.concatenate([alone ^ b for b in bits]), return_index=True)
        # Two bits apart within the part: one flip on either side, for members of which one has all other bits of the key.
        for bit in bits:
            there, at = find(middle, known ^ bit)
            links.append((own[first[there]], exact[origin[at[there]] % len(exact)]))
    # Three bits apart within the part: one and two flips meet, for members with all other bits equal.
    if len(exact) > 1:
        for k, a in enumerate(bits):
            for b in bits[:k]:
                there, at = find(middle, alone ^ a ^ b)
                links.append((exact[there], exact[origin[at[there]] % len(exact)]))
    return np.stack([np.concatenate(x) for x in zip(*links)], 1)


def _links(keys: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Pairs within three bits among sorted, complete keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    found = [_linked_by_values(int(keys[k]), own[k:k + n])
             for k, n in zip(starts[sizes > PAIRED], sizes[sizes > PAIRED])]
    ends = np.repeat(np.where(sizes > PAIRED, 0, starts + sizes), sizes)
    rows = np.arange(len(keys))
    for step in range(1, PAIRED):
        rows = rows[rows + step < ends[rows]]
        near = rows[np.bitwise_count(own[rows] ^ own[rows + step]) <= 3]
        found.append(np.stack([own[near], own[near + step]], 1))
    pairs = np.concatenate(found)
    return np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1), axis=0)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from rows sorted by key; the last key of a batch waits for the next."""
    def out(keys: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        pairs = _links(keys, own) if len(keys) else np.zeros((0, 2), _U)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, k].copy().view(np.int64)) for k in (0, 1)], names=["src", "dst"])

    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, own = (batch.column(c).to_numpy().view(_U) for c in ("key", "fingerprint"))
        if len(keys) and waiting and keys[-1] != waiting[0][0][0] or len(keys) and keys[0] != keys[-1]:
            waiting.append((keys, own))
            keys, own = (np.concatenate(x) for x in zip(*waiting))
            last = len(keys) - int(np.argmax(keys[::-1] != keys[-1]))
            yield out(keys[:last], own[:last])
            waiting = [(keys[last:], own[last:])]
        elif len(keys):
            waiting.append((keys, own))
    if waiting:
        yield out(*(np.concatenate(x) for x in zip(*waiting)))


def near_duplicates(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint (a long) and component_id for every row: the
    smallest doc_id that links of fingerprints at most three bits apart reach.

    Texts without words all have fingerprint zero and are linked like any
    other.  Rows with a null doc_id take part; a component of only such rows
    has a null component_id.  Other columns are not read.
    """
    spark = documents.sparkSession
    folder = new_output_folder(spark, "simhash")
    fingerprints(documents, shingle).write.parquet(f"{folder}/fingerprints")
    own = spark.read.parquet(f"{folder}/fingerprints")
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    # Each fingerprint becomes over a hundred rows, so few of them are still spread over many tasks.
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (distinct.select("fingerprint").repartition(spread, "fingerprint").mapInArrow(_variants, "key long, fingerprint long")
     .repartition("key").sortWithinPartitions("key").mapInArrow(_meet, "src long, dst long")
     .write.parquet(f"{folder}/links"))
    labels = connected_components(spark.read.parquet(f"{folder}/links")).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    least = placed.groupBy("label").agg(F.min("least").alias("component_id"))
    return (own.join(placed.join(least, "label").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_of_each(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """The rows of documents, all columns, without near-duplicates: of each
    component the row with the smallest doc_id stays.

    Rows are told apart by a number that is stored with them, so of repeated
    rows, or copies without an id, one stays too, and texts that share an id are
    judged each on its own.
    """
    spark = documents.sparkSession
    folder = new_output_folder(spark, "simhash-rows")
    (documents.select(F.struct(*documents.columns).alias("row"), F.monotonically_increasing_id().alias("number"))
     .write.option("compression", "zstd").parquet(folder))
    rows = spark.read.schema(f"row {documents.schema.simpleString()}, number long").parquet(folder)
    found = near_duplicates(rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")), shingle)
    ids = rows.select(F.col("number").alias("doc_id"), F.col("row.doc_id").alias("own"))
    first = F.min(F.struct(F.col("own").isNull(), "own", "doc_id"))["doc_id"]
    kept = found.join(ids, "doc_id").groupBy("component_id").agg(first.alias("kept")).select("kept")
    return rows.join(kept, F.col("number") == F.col("kept"), "left_semi").select("row.*")


def run_near_duplicates(spark, root: str) -> DataFrame:
    """Fingerprints and near-duplicate components of all documents."""
    found = near_duplicates(spark.read.parquet(table_path(root, "documents")))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
