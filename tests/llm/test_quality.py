import numpy as np
import pytest

from starmart.llm import quality, queries
from starmart.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_rows,
)
from tests.rows import create_df, collect_sorted_tuples


def junk(seed, word_count):
    """Generate deliberately corrupted text."""
    return generate_text(seed, word_count).upper().replace(" ", "#@! ")


@pytest.fixture(scope="module")
def network(spark):
    rows = [(n, generate_text(n, 60) if n % 3 else junk(n, 60)) for n in range(60)]
    labels = [(n, int(n % 3 > 0)) for n in range(60)] + [
        (9001, 1),
        (9002, None),
        (9004, 7),
        (None, 1),
        (12345, 0),
    ]
    labels = create_df(spark, "doc_id bigint, quality int", labels)
    return quality.train_classifier(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), labels, steps=80
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(
            param + rng.normal(0, 0.3, param.shape)
            for param in ByteNetwork.untrained(rng)
        )
    )
    texts = [generate_text(n, 99).encode()[:200] for n in range(4)]
    labels = np.array([0, 1, 1, 0])
    gradients = network.gradients(
        chunk_texts(texts)[0].reshape(4, 2, CHUNK_BYTES), labels
    )

    def compute_loss(name, delta):
        probabilities = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in gradients._asdict().items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(name, perturbation) - compute_loss(name, -perturbation)
        ) / 2 == pytest.approx((gradient * perturbation).sum(), rel=1e-4)


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 240, 241, 5000])
def test_chunks_cover_every_byte_window(length):
    text = np.random.default_rng(length).integers(0, 200, length, np.uint8).tobytes()
    chunks, counts = chunk_texts([b"before", text, b"after"])
    text_chunks = [chunk.tobytes() for chunk in chunks[1:-1]]
    assert list(counts) == [1, len(text_chunks), 1]
    assert all(chunk.rstrip(b"\xff") in text for chunk in text_chunks)
    assert all(
        any(text[start : start + 8] in chunk for chunk in text_chunks)
        for start in range(length)
    )


def test_end_of_long_text_affects_score(network):
    prefix = generate_text("opening", 5000)
    texts = [
        f"{prefix} {generate_text('rest', 100_000)}",
        f"{prefix} {junk('rest', 100_000)}",
    ]
    clean_score, corrupted_score = network.probabilities(
        [text.encode() for text in texts]
    )
    assert clean_score > 0.9 > 0.1 > corrupted_score


def test_scores_edge_case_rows_and_leaves_retained_rows_unchanged(spark, network):
    documents_df = create_documents_df(
        spark, [(1, generate_text("a", 80)), (2, junk("b", 80)), *EDGE_CASE_ROWS]
    ).selectExpr("*", "7 AS score")
    scores = collect_sorted_tuples(
        quality.score_documents(documents_df, network), "doc_id", "score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9001] == pytest.approx(dict(scores)[9002])
    filtered_df = quality.drop_low_quality_documents(documents_df, network)
    assert collect_sorted_tuples(
        filtered_df.filter("doc_id IN (1, 2)")
    ) == collect_sorted_tuples(documents_df.filter("doc_id = 1"))


def test_scores_default_to_one_half_without_labelled_texts(spark):
    network = quality.train_classifier(
        create_documents_df(spark, []),
        create_df(spark, "doc_id bigint, quality int", [(1, 1)]),
    )
    assert set(
        collect_sorted_tuples(
            quality.score_documents(
                create_documents_df(spark, EDGE_CASE_ROWS), network
            ),
            "score",
        )
    ) == {(0.5,)}
    assert quality.drop_low_quality_documents(
        create_documents_df(spark, []), network
    ).isEmpty()


def test_training_is_independent_of_held_out_labels_and_row_order(spark):
    rows = [(n, generate_text(n, 30)) for n in range(20)]
    ids_df = spark.range(20).toDF("doc_id")
    label_exprs = [
        "doc_id % 2",
        "if(crc32(string(doc_id)) % 5 = 0, 1 - doc_id % 2, doc_id % 2)",
    ]
    first_network, second_network = (
        queries.train_quality_classifier(
            create_documents_df(spark, ordered_rows),
            ids_df.selectExpr("doc_id", f"{label_expr} AS quality"),
        )
        for ordered_rows, label_expr in zip((rows, rows[::-1]), label_exprs)
    )
    assert all(map(np.array_equal, first_network, second_network))


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, sample_dir).collect()
    held_out_pairs = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(scored_rows) == len(read_rows(sample_dir, "documents", "doc_id"))
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for predicted, actual in held_out_pairs
                    if actual == label
                ]
            )
            >= 0.9
        )
