"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before has kept, with the columns of ``documents``; the last
returns the packing. ``run`` writes each stage's result to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import packing, pii, quality_classifier, shingle_join, suffix_dedup
from quayside.llm.linking import stored
from quayside.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Nulls and repeated rows are
    scored like any other row."""
    machine = quality_classifier.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality_classifier.keep_good(docs, machine)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class: that with the smallest doc_id. A row without
    a doc_id is compared under a large one made from its text; without a word it stays."""
    made = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    key = f"{max(docs.columns, key=len)}_key"  # longer than any column's name, so new
    keyed = docs.withColumn(key, F.coalesce("doc_id", F.when(F.col("text").rlike(r"\S"), made)))
    single = stored(keyed.where(F.col(key).isNotNull()).dropDuplicates([key, "text"]), "single-rows")
    copies = (shingle_join.join_near_duplicates(single.select(F.col(key).alias("doc_id"), "text"))
              .where("not kept").select(F.col("doc_id").alias(key)))
    return single.join(copies, key, "left_anti").select(*docs.columns).union(
        keyed.where(F.col(key).isNull()).select(*docs.columns))


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long strings that occur earlier. Where a cut parts the bytes of a character,
    what is left of it is dropped. A document of which nothing is left stays, empty."""
    return suffix_dedup.replace_texts(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; null texts stay null."""
    return pii.redact_texts(docs, pii.fit_field(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of permitted lengths."""
    return packing.byte_sequences(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated strings", without_repeated_strings),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
