"""Queries that run each operator with its production settings on a full table from a source data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    chat,
    exact_copies,
    mixing,
    neighbours,
    packing,
    personal_data,
    quality,
    simhash,
    substrings,
)
from starmart.llm.byte_network import ByteNetwork
from starmart.llm.documents import WHITE_SPACE
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokens import Vocabulary
from starmart.storage.scratch import create_scratch_dir

# Hold out 20% of the documents from training so that they can be used to evaluate the classifier.
_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_classifier(documents: DataFrame, labels: DataFrame) -> ByteNetwork:
    """The network, fitted to the quality labels of the documents that are not held out."""
    return quality.train_classifier(documents, labels.filter(f"NOT ({_HELD_OUT})"))


def build_training_mix(documents: DataFrame) -> mixing.MixPlan:
    """Build a mix 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs each."""
    return mixing.mix_sources(documents, weights=(3, 1, 2), volume=1.5, max_epochs=2)


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each piece a position in 2,048-token sequences. Token ids are replaced by a checksum to avoid shuffling them."""
    pieces = packing.tokenize_into_pieces(documents, _load_word_vocabulary(end_id=0))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the quality filter."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.score_documents(
        documents,
        train_quality_classifier(documents, read_table(spark, data_dir, "labels")),
    )
    prediction_expr = f"int(score >= {quality.MIN_QUALITY_SCORE}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "score", prediction_expr
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    matches = neighbours.search(
        index,
        embeddings.filter("vec_id % 50 = 0"),
        5,
        neighbours.estimate_candidates_for_recall(index, 5),
    )
    return matches.drop("cell")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words found in an earlier document, and return word counts and a hash of the result."""
    documents = read_table(spark, data_dir, "documents")
    cleaned = substrings.remove_duplicate_spans(
        documents, substrings.find_duplicate_spans(documents, min_words=50)
    )
    normalized_text = F.trim(
        F.regexp_replace("text", rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    allocations = build_training_mix(read_table(spark, data_dir, "documents")).documents
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return exact_copies.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("doc_key")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of rule-based PII spans, plus all spans including model-detected ones."""
    documents = read_table(spark, data_dir, "documents")
    document_spans = personal_data.spans_by_document(
        documents, personal_data.find_personal_data(documents)
    )
    serialize_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    rule_spans_expr = (
        f"filter(spans, span -> span.kind <> '{personal_data.LEARNT_KIND}')"
    )
    return document_spans.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in personal_data.RULES
        ),
        f"sha2({serialize_template.format(rule_spans_expr)}, 256) AS base_sha256",
        f"{serialize_template.format('spans')} AS spans",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in a scratch directory, then read them back and summarize each document."""
    output_dir = f"{create_scratch_dir(spark, 'tokens')}/files"
    write_token_files(
        read_table(spark, data_dir, "documents"),
        _load_word_vocabulary(end_id=2),
        output_dir,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component of near-duplicates."""
    components = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, radius=4
    )
    return components.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and render all conversations."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def _load_word_vocabulary(end_id: int) -> Vocabulary:
    return Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id,
        by_word=True,
    )
