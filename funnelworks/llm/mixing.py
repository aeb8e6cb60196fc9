"""Mixing a corpus to target shares of sources, languages and topics.

Words are summed per combination of source, language and topic.  Iterative
proportional fitting then scales these sums until every source, language and
topic has its target share of the whole, changing the combinations as little
as possible.  A document's chance to be taken is its combination's fitted sum
over the stored one, times a scale that all combinations share.  The scale that
makes the highest chance one meets the targets exactly, but a single rare
document can make it tiny.  Where it would keep too few words, it is raised and
the combinations that it lifts above one are taken whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import adopt_checkpoint_setting
from ..sources.tables import table_path
from .expressions import WORD

SIDES = ("source", "lang", "topic")

#: Targets flatten the stored shares by this power: rare values gain, common ones lose.
FLATTEN = 0.8

#: Least share of all words to keep; a mixture that meets its targets exactly may keep more.
KEEP = 0.4
#: Combinations of source, language and topic beyond this number are joined by shuffling.
SENT_TO_ALL = 200_000


def text_kind(text: Column) -> Column:
    """The topic used where documents carry none: what kind of text it is."""
    return (F.when(F.contains(text, F.lit(" | ")), "table").when(F.length(text) < 600, "note")
            .when(F.length(text) < 6000, "article").otherwise("long read"))


def flattened_targets(cells: DataFrame, side: str, power: float = FLATTEN) -> DataFrame:
    """side, target: the stored shares of a side's values to ``power``, summing to one."""
    shares = cells.groupBy(side).agg(F.pow(F.sum("words"), F.lit(power)).alias("t"))
    total = shares.agg(F.sum("t")).first()[0]
    return shares.select(side, (F.col("t") / F.lit(total)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4) -> DataFrame:
    """cells (source, lang, topic, words > 0) with ``weight``: the words
    scaled so that each side's values reach their target shares.

    A value without a target gets nothing.  Fitting ends when no share is
    further than ``tolerance`` from its target relative to it, or when targets
    that contradict each other stop it from coming nearer.
    """
    adopt_checkpoint_setting(cells.sparkSession)
    fitted, before = cells.withColumn("weight", F.col("words").cast("double")), float("inf")
    while True:
        for side in SIDES:
            sums = fitted.groupBy(side).agg(F.sum("weight").alias("sum")).join(targets[side], side, "left")
            factor = sums.select(side, F.coalesce(F.try_divide("target", "sum"), F.lit(0.0)).alias("factor"))
            fitted = (fitted.join(factor, side).withColumn("weight", F.col("weight") * F.col("factor"))
                      .withColumn(f"off_{side}", F.col("factor")).drop("factor"))
        fitted = fitted.checkpoint()
        # After the first round the weights sum to one, so factors tend to one.
        off = fitted.where("weight > 0").agg(F.greatest(*(F.max(F.abs(F.col(f"off_{s}") - 1)) for s in SIDES))).first()[0]
        fitted = fitted.drop(*(f"off_{s}" for s in SIDES))
        if off is None or off <= tolerance or before < float("inf") and off > 0.99 * before:
            return fitted
        before = off


def chance_scale(fitted: DataFrame, keep: float) -> float:
    """What to multiply weight / words with, so that chances of at most one keep
    the share ``keep`` of all words, or more where that meets the targets exactly.

    If all combinations with a target hold fewer words, all of them are whole.
    """
    words, weight, highest = fitted.agg(F.sum("words"), F.sum("weight"), F.max(F.col("weight") / F.col("words"))).first()
    if not weight:
        return 1.0
    scale = keep * words / weight
    if scale * highest <= 1:
        return 1 / highest
    while True:
        # What whole combinations lack is made up for by the others, which can make more of them whole.
        whole = F.col("weight") * scale >= F.col("words")
        taken, rest = fitted.agg(F.sum(F.when(whole, F.col("words")).otherwise(0)),
                                 F.sum(F.when(whole, 0.0).otherwise(F.col("weight")))).first()
        raised = (keep * words - taken) / rest if rest else scale
        if raised <= scale * (1 + 1e-9):
            return scale
        scale = raised


def mixing_chances(documents: DataFrame, topic: Column | None = None,
                   targets: dict[str, DataFrame] | None = None, keep: float = KEEP) -> DataFrame:
    """row (all columns of documents as a struct), topic, words, chance and
    taken for every row of documents.

    ``targets`` has a table (value, target) for each of source, lang and topic;
    by default the stored shares, flattened.  At least the share ``keep`` of all
    words is expected to be taken, see ``chance_scale``.  Null sources, languages and
    topics count as an empty value.  Texts without words weigh nothing and are
    not taken.  The draw depends on doc_id and text alone, so equal rows are
    taken or left together and a repeated run takes the same rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.struct(*documents.columns).alias("row"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("source", "lang")),
        F.coalesce(text_kind(text) if topic is None else topic, F.lit("")).alias("topic"),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
        (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / F.lit(float(1 << 52))).alias("draw"))
    adopt_checkpoint_setting(documents.sparkSession)
    cells = rows.where("words > 0").groupBy(*SIDES).agg(F.sum("words").alias("words")).checkpoint()
    fitted = rake(cells, targets or {s: flattened_targets(cells, s) for s in SIDES})
    scale = chance_scale(fitted, keep)
    chances = fitted.select(*SIDES, F.least(F.col("weight") / F.col("words") * scale, F.lit(1.0)).alias("raised"))
    # One row per combination: sent to all tasks if they are few, so that no text is shuffled.
    if cells.count() <= SENT_TO_ALL:
        chances = F.broadcast(chances)
    return (rows.join(chances, list(SIDES), "left")
            .withColumn("chance", F.when(F.col("words") > 0, F.col("raised")).otherwise(0.0))
            .select("row", "topic", "words", "chance", (F.col("draw") < F.col("chance")).alias("taken")))


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The rows of documents, all columns, that the mixture takes."""
    return mixing_chances(documents, **options).where("taken").select("row.*")


def run_mixing(spark, root: str) -> DataFrame:
    """Each document's chance and whether it is taken, at flattened shares."""
    found = mixing_chances(spark.read.parquet(table_path(root, "documents")).select("doc_id", "source", "lang", "text"))
    return found.select("row.doc_id", "row.source", "row.lang", "topic", "words", "chance", "taken")
