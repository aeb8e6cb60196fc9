"""Quality rules: readable threshold rules learned from labelled documents.

Every text is described by a few counts (words, symbols, repeated lines,
repeated phrases).  Sequential covering then learns a decision list from
labelled documents: a rule grows by adding the threshold that separates the
poor documents best, is pruned on rows held back from growing, and is kept
only while it stays precise there; the documents it covers are set aside and
the next rule is learned from the rest.  The list becomes one ordered Spark
conditional, so judging a corpus is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .expressions import WORD, let, words_of

#: Words in a phrase whose repetition counts.
PHRASE = 3

#: What is counted in every text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


#: Bits that hold a word's place in texts of up to 32,768 words.
PLACE_BITS = 15


def _words(stats: Column) -> Column:
    return F.greatest(stats["n_words"], F.lit(1))


#: Shares that the rules may test, each computed from a text's counts.
FEATURES = {
    "words": lambda s: s["n_words"],
    "letters_per_word": lambda s: s["word_chars"] / _words(s),
    "symbols_per_word": lambda s: s["n_symbols"] / _words(s),
    "repeated_lines_per_word": lambda s: s["n_dup_lines"] / _words(s),
    "repeated_word_share": lambda s: s["n_repeat_words"] / _words(s),
}


def _repeated_phrase_words(words: Column) -> Column:
    """Words lying in a phrase that the text holds twice or more.

    The hashes of phrases are sorted with their places, so equal phrases are
    neighbours.  In texts of up to 32,768 words both fit into one long, which
    sorts faster: 49 bits of hash above, the place below.
    """
    def covered(ordered: Column, phrase: Callable[[Column], Column], place: Callable[[Column], Column]) -> Column:
        same = lambda a, b: F.coalesce(phrase(a) == phrase(b), F.lit(False))
        again = F.filter(ordered, lambda p, k: same(p, F.get(ordered, k + 1)) | same(p, F.get(ordered, k - 1)))
        return F.aggregate(
            F.sort_array(F.transform(again, place)), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
            lambda a, i: F.struct((a["n"] + i + PHRASE - F.greatest(i, a["end"])).alias("n"), (i + PHRASE).alias("end")))["n"]

    def phrases(made: Callable[[Column, Column], Column]) -> Column:
        keys = F.transform(words, lambda w, i: made(F.xxhash64(w, *(F.get(words, i + k) for k in range(1, PHRASE))), i.cast("long")))
        return F.sort_array(F.slice(keys, 1, F.size(words) - PHRASE + 1))

    low = (1 << PLACE_BITS) - 1
    short = let(phrases(lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i)),
                lambda x: covered(x, lambda p: F.shiftright(p, PLACE_BITS), lambda p: p.bitwiseAND(F.lit(low))))
    long = let(phrases(lambda h, i: F.struct(h.alias("phrase"), i.alias("place"))),
               lambda x: covered(x, lambda p: p["phrase"], lambda p: p["place"]))
    return F.when(F.size(words) <= PHRASE, 0).when(F.size(words) <= low + 1, short).otherwise(long)


def text_statistics(text: Column) -> Column:
    """The counts of a text as a struct of longs: n_words, word_chars (code
    points in words), n_symbols, n_dup_lines (lines with a word that equal an
    earlier line) and n_repeat_words (words in three-word phrases found twice or
    more).  A null text counts as an empty one: all zero."""
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
        repeated = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        found = (F.size(words), F.length(F.array_join(words, "")), F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
                 repeated, _repeated_phrase_words(words))
        return F.struct(*(c.cast("long").alias(k) for k, c in zip(COUNTS, found)))

    return let(words_of(text), counts)


def fails_base(stats: Column) -> Column:
    """Fewer than 50 words, or over half of them in repeated phrases."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, stats: Column) -> Column:
        value = FEATURES[self.feature](stats)
        return value > self.threshold if self.above else value <= self.threshold


def _score(hit: np.ndarray, poor: np.ndarray) -> tuple[int, int]:
    return int((hit & poor).sum()), int((hit & ~poor).sum())


def _widest(values: np.ndarray, hit: np.ndarray, cut: float) -> float:
    """The cut moved to the middle of the gap it lies in among ``hit`` rows, so
    that a rule keeps its distance from either side."""
    low, high = values[hit & (values <= cut)], values[hit & (values > cut)]
    return float((low.max() + high.min()) / 2) if len(low) and len(high) else cut


def learn_decision_list(values: np.ndarray, poor: np.ndarray, *, precision: float = 0.95,
                        support: int = 8, cuts: int = 64) -> list[list[Condition]]:
    """Rules that find poor documents, most useful first; each is a list of
    conditions that must all hold.

    ``values`` has a row per labelled document and a column per feature.  Every
    third row is held back from growing: a rule is pruned there, and the list
    ends with the first rule that covers fewer than ``support`` poor documents
    or is less precise than ``precision`` on either part.
    """
    names, held, left = list(FEATURES), np.arange(len(values)) % 3 == 2, np.ones(len(values), bool)
    literals = [(k, above, cut) for k in range(len(names)) if len(values)
                for cut in np.unique(np.quantile(values[:, k], np.linspace(0, 1, cuts + 1)[:-1])) for above in (True, False)]
    holds = lambda k, above, cut: (values[:, k] > cut) == above
    tests, rules = np.array([holds(*x) for x in literals]), []
    while len(literals):
        hit, chosen = left & ~held, []
        while len(chosen) < 4:
            p0, n0 = _score(hit, poor)
            if not p0 or not n0:
                break
            p, n = tests[:, hit & poor].sum(1), tests[:, hit & ~poor].sum(1)
            gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(p + n, 1)) - np.log2(p0 / (p0 + n0)))
            best = int(gain.argmax())
            if gain[best] <= 1e-9:
                break
            k, above, cut = literals[best]
            chosen.append((k, above, _widest(values[:, k], hit, cut)))
            hit &= holds(*chosen[-1])

        covers = lambda used: left & np.logical_and.reduce([holds(*x) for x in used])

        def worth(used: list) -> float:
            p, n = _score(covers(used) & held, poor)
            return (p - n) / max(p + n, 1)

        while len(chosen) > 1 and worth(chosen[:-1]) >= worth(chosen):
            chosen.pop()
        if not chosen:
            return rules
        hit = covers(chosen)
        parts = [_score(hit & part, poor) for part in (held, ~held)]
        if _score(hit, poor)[0] < support or any(p < precision * (p + n) for p, n in parts):
            return rules
        rules.append([Condition(names[k], above, cut) for k, above, cut in chosen])
        left &= ~hit
    return rules


def verdict(rules: list[list[Condition]], stats: Column) -> Column:
    """The decision list as one ordered conditional: false for a text that a
    rule finds poor, else true."""
    if not rules:
        return F.lit(True)
    out = F
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(stats)
        out = out.when(holds, F.lit(False))
    return out.otherwise(F.lit(True))


def fit_quality_rules(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000,
                      ) -> list[list[Condition]]:
    """Learn rules from labels (doc_id, quality: 0 for poor).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their id, so what reaches the learner has a fixed bound; only their texts
    are counted.  Labels without an id or a quality are left out, as are
    documents that fail the base limits anyway.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    values = let(text_statistics(F.col("text")), lambda s: F.when(~fails_base(s), F.array(
        *(f(s).cast("double") for f in FEATURES.values()))))
    rows = sorted((r[0], r[1], r[2]) for r in documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select("doc_id", F.col("quality") == 0, values).collect() if r[2])
    return learn_decision_list(np.array([r[2] for r in rows], float).reshape(len(rows), len(FEATURES)),
                               np.array([r[1] for r in rows], bool))


def judged(text: Column, rules: list[list[Condition]]) -> Column:
    """The counts of a text with base_failed and kept, as one struct."""
    return let(text_statistics(text), lambda s: F.struct(
        *(s[k].alias(k) for k in COUNTS), fails_base(s).alias("base_failed"),
        (~fails_base(s) & verdict(rules, s)).alias("kept")))


def judge_documents(documents: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """doc_id, the counts, base_failed and kept for every row of documents.

    Rows stay one for one, with null or repeated ids too; a null or empty text
    has no words and fails.  Other columns are not read.
    """
    return documents.select("doc_id", F.inline(F.array(judged(F.col("text"), rules))))


def keep_good_documents(documents: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """The rows of documents, all columns, whose text is kept."""
    return documents.where(judged(F.col("text"), rules)["kept"])


def run_quality_rules(spark, root: str) -> DataFrame:
    """Judge every document by rules learned from the stored labels."""
    documents, labels = (spark.read.parquet(table_path(root, t)) for t in ("documents", "labels"))
    return judge_documents(documents, fit_quality_rules(documents, labels))
