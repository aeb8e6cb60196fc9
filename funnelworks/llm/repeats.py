"""Removing passages that documents repeat, however far apart they lie.

A passage is a run of 20 words that also starts earlier, in a document with a
smaller id or further up in the same one.  Comparing every run with every other
would move the whole corpus many times over, so each run is first known by an
anchor: of the short phrases in it, the one with the smallest hash.  Equal runs
have equal anchors, and neighbouring runs mostly share theirs.

1. Anchors that occur once in the corpus are dropped.
2. Every run of the others is dealt out by a 128-bit hash of its own words, and
   the first place of each is found by a minimum that tasks aggregate before
   they deal out.  So neither a phrase nor a passage that a third of all
   documents share gathers in one task.
3. First places go back to their documents, which are cut at all other runs of
   recurring anchors.

A task that has seen an anchor before settles further copies itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_output_folder
from ..sources.tables import table_path

#: Words in a passage, and in the phrases that anchor it.
RUN, PHRASE = 20, 6

#: Anchors or words that a task remembers before it starts over.
REMEMBERED = 500_000

#: Runs that a task hands on at a time.
HANDED = 1 << 18

#: Rows without an id come after all others, ordered by a hash of their text.
LAST = 1 << 62


def anchors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """hash, first and n: runs ``first`` to ``first + n - 1`` share an anchor."""
    if len(words) < RUN:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    size = len(words) - PHRASE + 1
    phrase = np.zeros(size, np.uint64)
    for k in range(PHRASE):
        phrase = phrase * np.uint64(0x9E3779B97F4A7C15) + word[k:k + size]
    phrase ^= phrase >> np.uint64(32)
    phrase *= np.uint64(0xD6E8FEB86659FD93)
    phrase ^= phrase >> np.uint64(29)
    within = RUN - PHRASE + 1
    least = np.concatenate([np.lib.stride_tricks.sliding_window_view(phrase[a:a + (1 << 16) + within - 1], within).argmin(1) + a
                            + np.arange(min(1 << 16, size - within + 1 - a)) for a in range(0, size - within + 1, 1 << 16)])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return phrase[least[first]].view(np.int64), first, np.diff(np.r_[first, len(least)])


def _batch(rows: list[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(kinds), kinds.values())],
                                      names=list(kinds))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All anchors; ``known`` from the third time that the task meets one."""
    times: dict[int, int] = {}
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            found = [anchors((t.as_py() or b"").split()) for t in part.column("text")]
            hashes, first, n = (np.concatenate(x) for x in zip(*found))
            known = []
            for h in hashes.tolist():
                times[h] = seen = times.get(h, 0) + 1
                known.append(seen > 2)
            if len(times) > REMEMBERED:
                times.clear()
            doc = np.repeat(part.column("doc").to_numpy(), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(doc), pa.array(first.astype(np.int32)),
                                              pa.array(n.astype(np.int8)), pa.array(known)],
                                             names=["anchor", "doc", "first", "n", "known"])


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, those that are known or not alone."""
    waiting, before = None, None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks()
        anchor = rows.column("anchor").to_numpy()
        same = anchor[1:] == anchor[:-1]
        keep = np.r_[anchor[0] == before, same] | np.r_[same, False] | rows.column("known").to_numpy()
        # Whether the last row is alone shows with the next batch.
        yield from rows.slice(0, len(rows) - 1).filter(pa.array(keep[:-1])).select(["doc", "first", "n"]).to_batches()
        waiting = rows.slice(len(rows) - 1).to_batches()[0]
        before = anchor[-2] if len(anchor) > 1 else before
    if waiting is not None and (waiting.column("known")[0].as_py() or waiting.column("anchor")[0].as_py() == before):
        yield waiting.select(["doc", "first", "n"])


class _WordCodes(dict):
    """64-bit codes of words, the same in every task."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return code


def _rolled(codes: np.ndarray, width: int, factor: int) -> np.ndarray:
    """A polynomial hash of every ``width`` codes in a row."""
    if width == 1:
        return codes
    half, size = _rolled(codes, width // 2, factor), width // 2
    both = half[:-size] * np.uint64(pow(factor, size, 1 << 64)) + half[size:]
    return both[:-1] * np.uint64(factor) + codes[width - 1:] if width % 2 else both


def _starts(places: pa.ListScalar, runs: int) -> np.ndarray:
    """Which of a text's runs the places (first, n) cover."""
    if not places.is_valid or runs <= 0:
        return np.zeros(0, np.int64)
    first, n = (places.values.field(k).to_numpy().astype(np.int64) for k in ("first", "n"))
    starts = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    return starts[starts < runs]  # texts that share an id share their places


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every run of recurring anchors."""
    codes = _WordCodes()

    def handed(found: list[tuple]) -> pa.RecordBatch:
        sizes = [len(f[4]) for f in found]
        columns = [np.concatenate([f[k] for f in found]) for k in (0, 1, 4)]
        doc, version = (np.repeat(np.array([f[k] for f in found], np.int64), sizes) for k in (2, 3))
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (columns[0].view(np.int64), columns[1].view(np.int64), doc, version, columns[2].astype(np.int32))],
            names=["high", "low", "doc", "version", "start"])

    for batch in batches:
        found, size = [], 0
        for doc, version, text, places in zip(*(batch.column(c) for c in ("doc", "version", "text", "places"))):
            if not places.is_valid:
                continue
            words = (text.as_py() or b"").split()
            starts = _starts(places, len(words) - RUN + 1)
            if not len(starts):
                continue
            code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
            other = (code ^ code >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
            other ^= other >> np.uint64(32)
            found.append((_rolled(code, RUN, 0x9E3779B97F4A7C15)[starts], _rolled(other, RUN, 0xC2B2AE3D27D4EB4F)[starts],
                          doc.as_py(), version.as_py(), starts))
            size += len(starts)
            if len(codes) > REMEMBERED:
                codes.clear()
            if size > HANDED:
                yield handed(found)
                found, size = [], 0
        if found:
            yield handed(found)


def with_first_runs(documents: DataFrame) -> DataFrame:
    """documents (doc, version, text in binary) with ``places``, the runs that
    may recur, and ``firsts``, those of them that do not start earlier.

    Both are null where there are none.  ``firsts`` has the runs of all texts
    with the same doc, told apart by version.
    """
    spark, folder = documents.sparkSession, new_output_folder(documents.sparkSession, "repeats")
    spread = F.when(F.col("known"), F.xxhash64("doc", "first")).otherwise(F.col("anchor"))
    (documents.select("doc", "text").mapInArrow(_anchor_rows, "anchor long, doc long, first int, n byte, known boolean")
     .repartition(spread).sortWithinPartitions("anchor")
     .mapInArrow(_recurring, "doc long, first int, n byte").write.parquet(f"{folder}/anchors"))
    places = (spark.read.parquet(f"{folder}/anchors").repartition("doc").distinct().groupBy("doc")
              .agg(F.collect_list(F.struct("first", "n")).alias("places")))
    # Only texts that share their id need a version; that of all others is zero, which takes no room beside each run.
    shared = (documents.groupBy("doc").agg(F.min("version").alias("least"), F.max("version").alias("most"))
              .where("least < most").select("doc", F.lit(True).alias("shared")))
    placed = documents.join(places, "doc", "left").join(shared, "doc", "left").select(
        "doc", F.when(F.col("shared"), F.col("version")).otherwise(F.lit(0).cast("long")).alias("version"), "text", "places")
    firsts = (placed.mapInArrow(_run_rows, "high long, low long, doc long, version long, start int")
              .groupBy("high", "low").agg(F.min(F.struct("doc", "version", "start")).alias("first")).select("first.*")
              .repartition("doc").groupBy("doc").agg(F.collect_list(F.struct("version", "start")).alias("firsts")))
    return placed.join(firsts, "doc", "left")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words left, joined by blanks,
    in UTF-8) for every row of documents.

    The first occurrence of a passage stays, by doc_id and place; rows without
    an id come last, rows with one id are ordered by a hash of their text, and
    equal rows count as one.  A null text has no words.  Other columns are not
    read.
    """
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.pmod(F.xxhash64("text"), F.lit(LAST)) + LAST).alias("doc"),
        F.xxhash64("text").alias("version"),
        F.col("text").cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, version, text, places, firsts in zip(*(batch.column(c) for c in ("doc", "version", "text", "places", "firsts"))):
                words, doc = (text.as_py() or b"").split(), doc.as_py()
                again = np.zeros(len(words) + 1, np.int64)
                again[_starts(places, len(words) - RUN + 1)] = 1
                if firsts.is_valid:
                    of, start = (firsts.values.field(k).to_numpy() for k in ("version", "start"))
                    again[start[of == version.as_py()]] = 0
                # A word goes if one of the RUN runs that hold it is not the first.
                before = np.cumsum(again)
                stay = before[:-1] == np.r_[np.zeros(RUN, np.int64), before][:len(words)]
                kept = words if stay.all() else [words[k] for k in np.flatnonzero(stay)]
                out.append((None if doc >= LAST else doc, len(words), len(words) - len(kept), b" ".join(kept)))
            yield _batch(out, doc_id=pa.int64(), n_words=pa.int64(), n_removed=pa.int64(), kept=pa.binary())

    return with_first_runs(rows).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary")


def run_repeats(spark, root: str) -> DataFrame:
    """What is left of every document without repeated passages."""
    return remove_repeats(spark.read.parquet(table_path(root, "documents"))).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
