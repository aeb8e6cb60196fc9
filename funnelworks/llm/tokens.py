"""Token ids of whole texts, as the ``tokenizers`` library gives them.

Texts repeat words far more often than they bring new ones.  A tokenizer that
splits at white space and ignores case gives a word the same ids wherever it
stands, so a few megabytes of text are cut into words and counted as distinct
words at once, and each worker encodes only words it has not met; any other
tokenizer gets the whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that a worker remembers in each of two generations, about 200 bytes each.
REMEMBERED = 600_000
#: Bytes of text that are cut into words together.
TOGETHER = 16_000_000

#: How a tokenizer declares that no token spans white space and that case does not matter.
WORDWISE = {"normalizer": {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    "post_processor": None}
#: Words of these characters need no normalizer once they are in lower case; runs of letters, single digits and
#: runs of other signs are the pieces that the rules above cut them into.
PLAIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")
SIMPLE = re.compile("[!-&(-;=-~\u00df-\u00f6\u00f8-\u00ff]+")
PIECE = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z\u00df-\u00f6\u00f8-\u00ff0-9]+")


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    _made: dict[str, TextEncoder] = {}

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        rules = json.loads(spec)
        end = rules["model"].get("end_of_word_suffix")
        self.by_word = bool(end) and all(rules.get(k) == v for k, v in WORDWISE.items()) and all(
            re.fullmatch(r"<\|\S+\|>", t["content"]) for t in rules["added_tokens"])
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        if self.by_word:
            # Plain words need no normalizer and may be encoded many to a text, as their last ids say where they end.
            pieces = [{"type": "WhitespaceSplit"}, WORDWISE["pre_tokenizer"]["pretokenizers"][1]]
            self.plain = Tokenizer.from_str(json.dumps(rules | {
                "normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": pieces}}))
            vocabulary = rules["model"]["vocab"]
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(end)]] = True

    @classmethod
    def shared(cls, spec: str) -> TextEncoder:
        """One encoder per worker process and tokenizer."""
        if spec not in cls._made:
            cls._made[spec] = cls(spec)
        return cls._made[spec]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _simple_ids(self, pieces: list[str]) -> Iterator[bytes]:
        texts = [" ".join(pieces[k:k + 200]) for k in range(0, len(pieces), 200)]
        for found in self.plain.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(found.ids, "<u4")
            joined, start = ids.tobytes(), 0
            for end in ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist():
                yield joined[start:end]
                start = end

    def _learn(self, words: list[str]) -> None:
        # A full stop or comma after a letter or digit is a token of its own.
        body = {w: w[:-1] for w in words if w[-1] in ".," and w[-2:-1].isalnum()}
        new = {body.get(w, w) for w in words} | {".", ","}
        new = [w for w in new if w not in self.known]
        small = list(map(str.lower, new))
        plain = [(w, s) for w, s in zip(new, small) if PLAIN.fullmatch(s)]
        self.known.update(zip([w for w, _ in plain], self._simple_ids([s for _, s in plain]), strict=True))
        mixed = [(w, PIECE.findall(s)) for w, s in zip(new, small) if w not in self.known and SIMPLE.fullmatch(s)]
        pieces = self._simple_ids([p for _, found in mixed for p in found])
        self.known.update((w, b"".join(islice(pieces, len(found)))) for w, found in mixed)
        other = [w for w in new if w not in self.known]
        self.known.update(zip(other, self._ids(other)))
        self.known.update((w, self.known[b] + self.known[w[-1]]) for w, b in body.items())

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words.  When a generation is full it becomes the
        older one, of which only words that occur again are kept."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {"": b""}
        found = list(map(self.known.get, words))
        missing = [w for w, i in zip(words, found) if i is None]
        if missing:
            again = list(map(self.older.get, missing)) if self.older else [None] * len(missing)
            self.known.update((w, i) for w, i in zip(missing, again) if i is not None)
            self._learn([w for w, i in zip(missing, again) if i is None])
            found = [self.known[w] if i is None else i for w, i in zip(words, found)]
        return found

    def _by_words(self, texts: pa.Array) -> Iterator[bytes]:
        # The names of special tokens keep their case.
        special = pc.match_substring(texts, "<|")
        lowered = pc.if_else(special, texts, pc.ascii_lower(texts)) if pc.any(special).as_py() else pc.ascii_lower(texts)
        cut = pc.ascii_split_whitespace(lowered)
        words = cut.flatten().dictionary_encode()
        # No word holds a blank, so one long text is the quickest way to Python strings.
        distinct = pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary)
        ids = self._word_ids(pc.binary_join(distinct, pa.scalar(" ", pa.large_string()))[0].as_py().split(" "))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        codes = words.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        place = np.repeat(starts[codes] - ends[:-1], lengths)
        place += np.arange(len(place))
        joined = np.frombuffer(b"".join(ids), "<u4")[place].tobytes()
        bounds = (ends[cut.offsets.to_numpy() - cut.offsets[0].as_py()] * 4).tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield joined[start:end]

    def __call__(self, texts: pa.Array | Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, a null one as empty."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word:
            for text in texts:
                yield self._ids([text.as_py()])[0]
            return
        size = np.cumsum(pc.binary_length(texts).to_numpy())
        start = 0
        while start < len(texts):
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + TOGETHER, "right")))
            yield from self._by_words(texts[start:end])
            start = end


def read_tokenizer(path: str) -> str:
    """The tokenizer's description, read once on the driver and sent along."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size()


def token_ids(documents: DataFrame, path: str, *columns: str | Column, counts_only: bool = False,
              width: int = 4) -> DataFrame:
    """``columns`` of documents with ``ids``, every row's whole text encoded
    without special tokens, or only with their number, ``n_tokens``.  A null
    text is an empty one.  ``width`` is the bytes an id takes, 2 or 4."""
    spec = documents.sparkSession.sparkContext.broadcast(read_tokenizer(path))
    rows = documents.select(*columns, F.col("text").cast("string").alias("text"))
    out, kind = ("n_tokens", pa.int64()) if counts_only else ("ids", pa.binary())
    schema = rows.drop("text").schema.add(out, "long" if counts_only else "binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(spec.value)
        for batch in batches:
            found = encoder(batch.column("text"))
            if counts_only:
                found = (len(i) // 4 for i in found)
            elif width == 2:
                found = (np.frombuffer(i, "<u4").astype("<u2").tobytes() for i in found)
            ids = pa.array(found, kind)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], names=[*batch.schema.names[:-1], out])

    return rows.mapInArrow(encode, schema)
