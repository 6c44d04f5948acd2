"""Score documents with a byte-level convolutional network and filter out low-quality ones."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import byte_network
from starmart.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from starmart.llm.documents import select_keyed_texts
from starmart.llm.tasks import flat_map_rows, distribute_package, slice_batch

MIN_QUALITY_SCORE = 0.3


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = 6000,
    chunks_per_doc: int = 24,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on texts whose `label_col` in `labels` is 0 or 1. Other rows are ignored.

    Training uses at most `sample_rows` documents, sampled by a hash of the id, and at most `chunks_per_doc`
    evenly spaced chunks from each (18 MB by default). The result does not depend on row order. If there are
    no labelled texts, every text scores 0.5.
    """

    def sample_chunks(doc_id: int, target: int, text: bytes) -> Iterator[tuple]:
        chunks, _ = chunk_texts([text])
        chunk_indices = (
            np.linspace(0, len(chunks) - 1, min(len(chunks), chunks_per_doc))
            .round()
            .astype(int)
        )
        yield doc_id, target, chunks[chunk_indices].tobytes()

    texts = select_keyed_texts(documents)
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    valid_labels = labels.filter(F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).cast("int").alias("target")
    )
    sampled_labels = (
        valid_labels.join(texts, "doc_id", "left_semi")
        .orderBy(sample_hash, "doc_id", "target")
        .limit(sample_rows)
    )
    labelled_texts = texts.join(F.broadcast(sampled_labels), "doc_id").selectExpr(
        "doc_id", "target", "binary(text)"
    )
    doc_chunks = flat_map_rows(
        labelled_texts, sample_chunks, "doc_id bigint, target int, chunks binary"
    )
    sample = (
        doc_chunks.orderBy(sample_hash, *doc_chunks.columns)
        .limit(sample_rows)
        .collect()
    )
    examples = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES) for row in sample
    ]
    return byte_network.train(
        examples, np.array([row.target for row in sample]), steps, seed
    )


def score_documents(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add or replace `score`, the probability of label 1, in a single pass with no shuffle.

    The score depends only on the document's full text. Null text is scored as an empty string.
    """
    return documents.withColumn("score", _score(documents, network))


def drop_low_quality_documents(
    documents: DataFrame, network: ByteNetwork, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged."""
    return documents.filter(_score(documents, network) >= min_score)


def _score(documents: DataFrame, network: ByteNetwork) -> Column:
    @F.arrow_udf("double")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        batches = slice_batch(pa.record_batch({"text": texts}))
        return pa.array(
            np.concatenate(
                [network.probabilities(batch["text"].to_pylist()) for batch in batches]
            )
        )

    distribute_package(documents.sparkSession)
    return predict_probabilities(F.expr("binary(coalesce(string(text), ''))"))
