"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source table directory.
Every stage except the last returns rows from its input with the schema unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.exact_copies import drop_exact_duplicates
from starmart.llm.mixing import resample_documents
from starmart.llm.quality import drop_low_quality_documents
from starmart.llm.queries import (
    build_packing_plan,
    train_quality_classifier,
    read_table,
    build_training_mix,
)
from starmart.llm.simhash import drop_near_duplicates
from starmart.storage.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier, trained on the `labels` table, rejects."""
    return drop_low_quality_documents(
        docs, train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match each source's target weight. Repeated documents keep their `doc_id`."""
    return resample_documents(docs, build_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document, including repeated documents, to a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
