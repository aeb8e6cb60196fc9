"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut the same bytes, so their tokens meet wherever both end.
These places cut both lists of ids into groups.  Every token has at least one
byte, so the last tokens of a group, and only they, end together: they are its
link.

How often a link occurs in the whole corpus tells a usual translation from a
chance one.  Documents are kept in blocks of a few megabytes.  A block sends
each of its different links once and gets the totals of just these back, so
nothing that grows with the corpus is broadcast.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_output_folder
from ..sources.tables import table_path
from .tokens import read_tokenizer, tokenizer_path

#: How byte-level tokenizers of this kind cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose links are looked up together.
BLOCK = 8_000_000
#: Bytes of text whose alignment a worker holds before it hands it on.
TOGETHER = 1_000_000
#: A run of so many signs without white space goes to the library that merges long runs in less than quadratic time.
LONG_RUN = re.compile(r"\S{3000}")

ALIGNED = "doc_id long, block long, n_a long, n_b long, n_groups long, groups string, links array<long>"


def byte_of_sign() -> dict[str, int]:
    """The signs that byte-level vocabularies write for bytes: printable ones
    stand for themselves, the others are numbered from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteLevel:
    """Ids and bytes of a byte-level tokenizer given by its description."""

    def __init__(self, spec: str):
        import tiktoken

        self.spec = spec
        model, signs = json.loads(spec)["model"], byte_of_sign()
        self.bytes = {i: bytes(signs[s] for s in token) for token, i in model["vocab"].items() if set(token) <= signs.keys()
                      and not re.fullmatch(r"<\|\S+\|>", token)}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        # Ids that follow the order of merges are all that the quicker library needs.
        self.quick = merged == sorted(merged) and tiktoken.Encoding(
            "described", pat_str=SPLIT, mergeable_ranks={b: i for i, b in self.bytes.items()}, special_tokens={})

    @cached_property
    def tokenizer(self):
        """The library that takes any text, made when a text needs it."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.spec)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if self.quick and not LONG_RUN.search(text):
            return self.quick.encode_to_numpy(text).astype(np.int64)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int64)


class Pieces:
    """Ids and bytes of a piece model, which puts a blank before the text."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = {i: bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode()
                      for i, n in enumerate(names)}

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


class Aligner:
    _made: dict[int, Aligner] = {}

    def __init__(self, spec: str, model: bytes):
        self.a, self.b = ByteLevel(spec), Pieces(model)
        self.width = len(self.b.bytes)
        self.sizes = [np.array([len(t.bytes.get(i, b"")) for i in range(max(t.bytes) + 1)]) for t in (self.a, self.b)]
        self.n_names = max(*self.a.bytes, *self.b.bytes) + 1
        #: Every id as text with each of the signs that may follow it.
        self.names = np.array([f"{i}{sign}" for sign in ",|;" for i in range(self.n_names)], "S")

    @classmethod
    def shared(cls, spec: str, model: bytes) -> Aligner:
        """One aligner per worker process and pair of tokenizers."""
        key = hash((spec, model))
        if key not in cls._made:
            cls._made[key] = cls(spec, model)
        return cls._made[key]

    def __call__(self, text: str | None) -> tuple[int, int, int, str, np.ndarray]:
        """Numbers of ids of both and of groups, the groups as text, and the
        links, each as one number.  All are empty unless both tokenizers give
        back the text's bytes."""
        nothing = 0, 0, 0, "", np.empty(0, np.int64)
        if not text:
            return nothing
        a, b, whole = self.a.encode(" " + text), self.b.encode(text), b" " + text.encode()
        if b"".join(map(self.b.bytes.get, b)) != whole:
            return nothing
        b = np.array(b, np.int64)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        if ends_a[-1] != len(whole):  # a byte-level token never changes a byte, it can only be missing
            return nothing
        is_end = np.zeros((2, len(whole) + 1), bool)
        is_end[0, ends_a] = is_end[1, ends_b] = True
        last_a, last_b = is_end[1, ends_a], is_end[0, ends_b]
        links = a[last_a] * self.width + b[last_b]
        return len(a), len(b), len(links), self.written(a, b, last_a, last_b), links

    def written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``, given which ids are the last of their group."""
        before = np.concatenate(([0], np.flatnonzero(last_b) + 1))  # ids of b before each group
        place = np.arange(len(a)) + before[np.cumsum(last_a) - last_a]
        names, of_b = np.empty(len(a) + len(b), np.int64), np.ones(len(a) + len(b), bool)
        of_b[place] = False
        names[place] = a + self.n_names * last_a
        names[of_b] = b + 2 * self.n_names * last_b
        return self.names[names].tobytes().translate(None, b"\0")[:-1].decode()


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per document its ids' alignment: n_a, n_b, n_groups, ``groups`` as
    ``a1,a2|b1;a3|b2,b3`` and ``links``, numbers that hold the first tokenizer's
    id times the second's number of pieces, plus its id.
    ``block`` names the documents that were read together.

    A null or empty text, or one that a tokenizer cannot give back (it may
    normalise signs away), has no tokens.  Rows stay apart when ids repeat or
    are null; other columns are not read.
    """
    spark = documents.sparkSession
    with open(pieces, "rb") as file:
        model = file.read()
    shared = spark.sparkContext.broadcast((read_tokenizer(byte_level), model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.shared(*shared.value)
        block, size = TaskContext.get().partitionId() << 32, 0
        names = [c.split()[0] for c in ALIGNED.split(", ")]
        kinds = [pa.int64()] * 5 + [pa.string()]

        def made(rows: list[tuple]) -> pa.RecordBatch:
            *plain, links = zip(*rows) if rows else [()] * 7
            ends = np.cumsum([0, *map(len, links)])
            links = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.empty(0, np.int64), *links]))
            return pa.RecordBatch.from_arrays([*map(pa.array, plain, kinds), links], names=names)

        for batch in batches:
            rows, waiting = [], 0
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                text = text.as_py()
                length = len(text or "")
                if size and size + length > BLOCK:
                    block, size = block + 1, 0
                size += length
                rows.append((doc_id.as_py(), block, *aligner(text)))
                waiting += length
                if waiting > TOGETHER:
                    yield made(rows)
                    rows, waiting = [], 0
            yield made(rows)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                            ).mapInArrow(align, ALIGNED)


def with_link_counts(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """``aligned`` (stored, as it is read twice) with n_best and count_sum in
    place of the links: how many links are the commonest in the corpus for
    their second id, ties included, and the links' corpus-wide counts added up."""
    links = aligned.select(F.col("block").alias("home"), F.explode("links").alias("link"))
    # A filter and a column that both uses of the counts need anyway: so Spark counts the links once.
    local = links.where("link IS NOT NULL").groupBy("home", "link").agg(F.count("*").alias("n"))
    totals = local.groupBy("link").agg(F.sum("n").alias("total"))
    highest = F.max("total").over(Window.partitionBy(F.col("link") % n_pieces))
    found = local.join(totals.select("link", "total", (F.col("total") == highest).alias("best")), "link")
    kept = [f for f in aligned.schema if f.name not in ("block", "links")]

    def add_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts.column("link").to_numpy())
        known, total, best = (counts.column(c).to_numpy()[order] for c in ("link", "total", "best"))
        out, sums = documents.select([f.name for f in kept]), []
        for links in documents.column("links").chunks:
            place = np.searchsorted(known, links.flatten().to_numpy())
            ends = links.offsets.to_numpy() - links.offsets[0].as_py()
            sums.append([np.diff(np.concatenate(([0], np.cumsum(values[place])))[ends]) for values in (best, total)])
        for name, values in zip(("n_best", "count_sum"), zip(*sums)):
            out = out.append_column(name, pa.array(np.concatenate(values), pa.int64()))
        return out

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", n_best long, count_sum long"
    return aligned.groupBy("block").cogroup(found.groupBy("home")).applyInArrow(add_up, schema)


def run_alignment(spark, root: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align all documents' ids of a byte-level and a piece tokenizer."""
    import sentencepiece

    pieces = pieces or tokenizer_path("piece_bpe_32k.model")
    aligned = align_tokenizers(spark.read.parquet(table_path(root, "documents")),
                               byte_level or tokenizer_path("byte_bpe_50k.json"), pieces)
    folder = new_output_folder(spark, "alignment")
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    aligned.withColumn("groups", digest).write.option("compression", "zstd").parquet(folder)
    n_pieces = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    return with_link_counts(spark.read.parquet(folder), n_pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))
