"""Documents that hold passages of a benchmark, and what is left without them.

Every ten consecutive words of a benchmark item form a window; a shorter item
is one window.  The windows' hashes go to all tasks as a hash set, each task
looks up the hashes at every word of its documents, and only where one is
found are the words themselves compared.  Only hits are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import table_path

LENGTH = 10
#: Windows beyond this number are joined by shuffling instead of being sent to every task (about 150 bytes each).
SENT_TO_ALL = 1_000_000

_SIGNS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
#: A word with all signs in front of it, in texts that still have their capital letters.
WITH_SIGNS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Words of a text: runs of digits, letters (A-Z in lower case) and all
    characters beyond ASCII; none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + _SIGNS, string.ascii_lowercase + " " * len(_SIGNS))
    return F.array_remove(F.split(plain, " "), "")


def window_hash(words: Column, place: Column, length: int) -> Column:
    """Hash of ``length`` words from ``place`` (from 0)."""
    return F.xxhash64(F.lit(length), *(F.get(words, place + k) for k in range(length)))


def benchmark_windows(benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each different window once: size, window (its words) and items, the ids
    that hold it.  Items without a word have none; an item without an id still
    has windows, but no name in the result."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(length))
    placed = words.where(F.size("words") > 0).select(
        "item", "words", size.alias("size"), F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("place"))
    return (placed.select("size", F.slice("words", F.col("place"), F.col("size")).alias("window"), "item")
            .groupBy("size", "window").agg(F.collect_set("item").alias("items")))


def _row_key() -> Column:
    """Equal for rows that agree in id and text, which are hit alike."""
    return F.md5(F.concat_ws("\n", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.col("text")))


def find_passages(documents: DataFrame, benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """key (of a document), place (its first word, from 0), size and items of
    every occurrence of a benchmark window."""
    windows = benchmark_windows(benchmark, length).checkpoint()
    sizes = sorted((r["size"], r["n"]) for r in windows.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect())
    hashed = windows.withColumn("hash", F.lit(0).cast("long"))
    for size, _ in sizes:
        hashed = hashed.withColumn("hash", F.when(F.col("size") == size, window_hash(F.col("window"), F.lit(0), size)).otherwise(F.col("hash")))
    if sum(n for _, n in sizes) <= SENT_TO_ALL:
        hashed = F.broadcast(hashed)
    words = documents.select("doc_id", "text", plain_words(F.col("text")).alias("words"))
    placed = words.select("doc_id", "text", "words", F.posexplode("words").alias("place", "word"))
    found = None
    for size, _ in sizes:
        # Hashes of a size are told apart by the size in them.
        here = placed.withColumn("hash", window_hash(F.col("words"), F.col("place"), size)).join(hashed.where(F.col("size") == size), "hash")
        here = here.where(F.slice("words", F.col("place") + 1, size) == F.col("window")).select(
            _row_key().alias("key"), "place", "size", "items")
        found = here if found is None else found.unionByName(here)
    if found is None:
        found = documents.sparkSession.createDataFrame([], "key string, place int, size int, items array<string>")
    return found


def _with_hits(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``documents``, which carry their key as ``__key``, with hit_words and items instead."""
    found = found.checkpoint()
    covered = found.select("key", F.explode(F.sequence("place", F.col("place") + F.col("size") - 1)).alias("word"))
    hits = covered.groupBy("key").agg(F.sort_array(F.collect_set("word")).alias("__hits"))
    items = found.select("key", F.explode("items").alias("item")).groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("__items"))
    judged = hits.join(items, "key", "left")
    return (documents.join(judged, F.col("__key") == judged["key"], "left")
            .withColumn("hit_words", F.coalesce("__hits", F.array().cast("array<int>")))
            .withColumn("items", F.coalesce("__items", F.array().cast("array<string>")))
            .drop(judged["key"]).drop("__key", "__hits", "__items"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with ``hit_words`` (places of words inside a benchmark
    window, ascending) and ``items`` (ids of the benchmark items that have a
    window in them, ascending as strings); both are empty for clean ones.

    A null text has no words.  Equal rows are hit alike; ids may repeat or be
    null.  Columns of the documents keep their names; ``hit_words`` and
    ``items`` replace any of that name.
    """
    return _with_hits(documents.withColumn("__key", _row_key()), find_passages(documents, benchmark, length))


def remove_passages(documents: DataFrame, benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents without the benchmark's passages: hit words go with the
    signs in front of them.  Clean texts stay as they are."""
    judged = find_contamination(documents, benchmark, length)
    parts = F.regexp_extract_all("text", F.lit(WITH_SIGNS), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("hit_words"))
    tail = F.regexp_extract("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*$", 0)
    left = F.concat(F.array_join(F.transform(kept, lambda k: F.get(parts, k)), ""), tail)
    return judged.withColumn("text", F.when(F.size("hit_words") > 0, left).otherwise(F.col("text"))).select(*documents.columns)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents that hold no benchmark window."""
    return find_contamination(documents, benchmark, length).where(F.size("hit_words") == 0).select(*documents.columns)


def run_decontamination(spark, root: str) -> DataFrame:
    """Benchmark passages in all stored documents."""
    documents = spark.read.parquet(table_path(root, "documents"))
    found = find_passages(documents, spark.read.parquet(table_path(root, "benchmark")))
    # The words are counted before the join, so that no text is shuffled.
    counted = documents.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"), _row_key().alias("__key"))
    n_hit = F.size("hit_words").cast("long")
    return _with_hits(counted, found).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
