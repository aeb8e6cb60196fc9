"""Finding and masking secrets in texts.

Every rule is a regular expression.  From it follows a Boolean query of
trigrams: in each way the expression can match, the three-letter pieces that
must be there.  An inverted index lists the documents of each such trigram,
its postings are intersected, and only the documents left are searched with
the expression itself.  A rule with a way to match that needs no trigram, such
as a run of hex digits, searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as regex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import adopt_checkpoint_setting
from ..sources.tables import table_path
from .expressions import let


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

#: Documents are first met by their hash's remainder; so many remainders fit a broadcast of a few megabytes.
SLOTS = 1 << 18

_GAP = None


def _ways(parsed) -> set[tuple]:
    """The ways to match, each a run of characters with gaps between."""
    found: set[tuple] = {()}
    for code, arg in parsed:
        if code is op.LITERAL:
            step = {(chr(arg).lower(),)}
        elif code is op.IN and len(arg) <= 8 and all(c is op.LITERAL for c, _ in arg):
            step = {(chr(a).lower(),) for _, a in arg}
        elif code is op.BRANCH:
            step = set().union(*(_ways(way) for way in arg[1]))
        elif code is op.SUBPATTERN:
            step = _ways(arg[3])
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT) and arg[0] <= 3:
            once, step = _ways(arg[2]), {()}
            for _ in range(arg[0]):
                step = {a + b for a in step for b in once}
            step = step | {a + b for a in step for b in once} if arg[1] == arg[0] + 1 else step if arg[1] == arg[0] else {
                (*a, _GAP) for a in step}
        elif code is op.AT:
            step = {()}
        else:
            step = {(_GAP,)}
        found = {a + b for a in found for b in step}
        if len(found) > 500:
            found = {(_GAP,)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams of which a matching text holds at least one
    whole set; None if some match needs no trigram."""
    sets = set()
    for way in _ways(regex.parse(pattern)):
        runs = "".join("\0" if c is _GAP else c for c in way).split("\0")
        sets.add(frozenset(r[k:k + 3] for r in runs for k in range(len(r) - 2)))
    least = [s for s in sets if not any(other < s for other in sets)]
    return None if frozenset() in sets else sorted(least, key=sorted)


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """start, rule number and end of each match, in code points."""
    def placed(x: Column) -> Column:
        return F.aggregate(
            F.arrays_zip(x["before"], x["found"], x["tested"]),
            F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
            lambda a, m: let(a["at"] + F.length(m["before"]), lambda start: F.struct(
                (start + F.length(m["found"])).alias("at"),
                F.when(F.length(m["tested"]) >= rule.least, F.array_append(a["spans"], F.struct(
                    start.alias("start"), F.lit(number).alias("rule"), (start + F.length(m["found"])).alias("end"))))
                .otherwise(a["spans"]).alias("spans"))))["spans"]

    found, tested = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)) for g in (0, rule.group))
    parts = let(found, lambda x: F.struct(
        F.slice(F.split(text, rule.pattern, -1), 1, F.size(x)).alias("before"), x.alias("found"), tested.alias("tested")))
    return F.when(text.rlike(rule.pattern), let(parts, placed)).otherwise(F.array().cast(SPANS))


SPANS = "array<struct<start:int,rule:int,end:int>>"


def find_secrets(documents: DataFrame, carried: Column, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """row (``carried``) and spans for every row of documents: start, rule
    (its place in ``rules``) and end of each secret in the whole text, in
    code points, by start and rule.

    A null text has no secrets.  Repeated rows and null ids stay as they are.
    """
    spark = documents.sparkSession
    queries = [trigram_query(r.pattern) for r in rules]
    text = F.coalesce("text", F.lit(""))
    key = [F.xxhash64("doc_id", "text").alias("k1"), F.hash("doc_id", "text").alias("k2")]
    always = [_spans(text, k, r) for k, (r, q) in enumerate(zip(rules, queries)) if q is None]
    scanned = documents.select(carried.alias("row"), *key, reduce(F.concat, always, F.array().cast(SPANS)).alias("spans"))
    wanted = [(t, k, n, len(s)) for k, q in enumerate(queries) for n, s in enumerate(q or ()) for t in sorted(s)]
    if not wanted:
        return scanned.select("row", F.sort_array("spans").alias("spans"))

    trigrams = F.array(*(F.lit(t) for t in sorted({w[0] for w in wanted})))
    postings = documents.select(*key, F.explode(let(F.lower(text), lambda low: F.filter(
        trigrams, lambda t: F.contains(low, t)))).alias("trigram"))
    sets = spark.range(1).select(F.inline(F.array(*(F.struct(*(
        F.lit(v).alias(n) for v, n in zip(w, ("trigram", "rule", "way", "needed")))) for w in wanted))))
    adopt_checkpoint_setting(spark)
    # Stored, as both the slots and the rules to verify are read from them.
    candidates = (postings.join(F.broadcast(sets), "trigram").groupBy("k1", "k2", "rule", "way", "needed")
                  .agg(F.size(F.collect_set("trigram")).alias("found")).where("found = needed")
                  .groupBy("k1", "k2").agg(F.collect_set("rule").alias("rules")).checkpoint())
    slots = candidates.select(F.pmod("k1", F.lit(SLOTS)).alias("slot")).distinct()
    verified = reduce(F.concat, (
        F.when(F.array_contains("rules", k), _spans(F.col("text"), k, r)).otherwise(F.array().cast(SPANS))
        for k, (r, q) in enumerate(zip(rules, queries)) if q))
    # At most SLOTS rows are broadcast, whatever the number of candidates.
    found = (documents.select(*key, "text").join(F.broadcast(slots), F.pmod("k1", F.lit(SLOTS)) == F.col("slot"), "left_semi")
             .join(candidates, ["k1", "k2"]).select("k1", "k2", verified.alias("more")).where(F.size("more") > 0)
             .dropDuplicates(["k1", "k2"]))
    return scanned.join(found, ["k1", "k2"], "left").select("row", F.sort_array(F.concat(
        "spans", F.coalesce("more", F.array().cast(SPANS)))).alias("spans"))


def mask_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """documents, all columns, with every secret in ``text`` replaced by its
    kind in brackets, and ``n_chars``, if there, counted anew."""
    kinds = F.array(*(F.lit(f"[{r.kind}]") for r in rules))
    text = F.col("row")["text"]
    done = F.aggregate("spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), lambda a, s: F.when(
        s["end"] <= a["at"], a).otherwise(F.struct(F.concat(a["out"], F.when(s["start"] >= a["at"], F.concat(
            text.substr(a["at"] + 1, s["start"] - a["at"]), F.get(kinds, s["rule"]))).otherwise("")).alias("out"),
            s["end"].alias("at"))))
    masked = F.when(F.size("spans") > 0, let(done, lambda a: F.concat(
        a["out"], text.substr(a["at"] + 1, F.length(text))))).otherwise(text)
    rows = find_secrets(documents, F.struct(*documents.columns), rules).select("row", masked.alias("masked"))
    return rows.select(*(
        F.col("masked").alias("text") if c == "text" else
        F.coalesce(F.length("masked").cast("long"), F.col("row")[c]).alias(c) if c == "n_chars" else F.col("row")[c].alias(c)
        for c in documents.columns))


def run_secret_scan(spark, root: str) -> DataFrame:
    """Secrets of every document: counts, all spans as text, and a digest of
    those of the first three rules."""
    rows = find_secrets(spark.read.parquet(table_path(root, "documents")), F.col("doc_id"))
    kinds = F.array(*(F.lit(r.kind) for r in RULES))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["rule"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rule"] == number)).cast("long").alias(f"n_{RULES[number].kind}")

    return rows.select(F.col("row").alias("doc_id"), count(0), count(1), count(2),
                       F.sha2(listed(F.filter("spans", lambda s: s["rule"] < 3)), 256).alias("base_sha256"),
                       listed(F.col("spans")).alias("spans"))
