"""From stored documents to packed training sequences.

Each stage takes a session, the documents left so far and the folder of stored
tables.  ``run`` writes what a stage returns to the shared checkpoint folder
and reads it back for the next, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelworks.llm import mixing, packing, quality_rules, secrets, simhash
from funnelworks.llm.tokens import tokenizer_path
from funnelworks.session import new_output_folder
from funnelworks.sources.tables import table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules learned from stored labels keep."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return quality_rules.keep_good_documents(docs, quality_rules.fit_quality_rules(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles
    are linked by at most three differing bits."""
    return simhash.keep_one_of_each(docs, shingle=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by their kind."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with flattened shares of sources, languages and text kinds."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_output_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
