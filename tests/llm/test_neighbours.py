import math

import numpy as np
import pytest

from starmart.llm import neighbours, queries
from starmart.llm.multi_index import cells_by_distance
from tests.llm.corpus import create_documents_df, read_rows
from tests.rows import collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector)
        for vec_id, vector in vectors.items()
    }
    for query_id in query_ids:
        scored = sorted(
            (-unit_vectors[query_id] @ unit_vector, vec_id)
            for vec_id, unit_vector in unit_vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_yields_all_cells_by_ascending_distance():
    left, right = np.random.default_rng(0).integers(0, 9, (2, 7)).astype(float)
    cells = list(cells_by_distance(left, right))
    assert sorted(cells) == list(range(49))
    assert (np.diff(np.add.outer(left, right).ravel()[cells]) >= 0).all()


def test_clustered_vectors_reach_target_recall_with_few_candidates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=3000)] + rng.normal(
        0, 0.15, (3000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = create_documents_df(spark, list(vectors.items()), EMBEDDING_SCHEMA)
    index = neighbours.build_index(embeddings_df, sample_rows=1000, block_rows=256)
    candidate_count = neighbours.estimate_candidates_for_recall(index, 5)
    actual = collect_sorted_tuples(
        neighbours.search(
            index, embeddings_df.filter("vec_id % 50 = 0"), 5, candidate_count
        )
    )
    assert index.layout.entries == 3000 and candidate_count < 300
    assert (
        recall(actual, list(brute_force_neighbours(vectors, range(0, 3000, 50), 5)))
        >= 0.9
    )


def test_duplicate_vectors_span_blocks_and_ties_break_by_lowest_id(tight_spark):
    rng = np.random.default_rng(2)
    vectors = {
        n: [0.3, -1.7, 0.9] if n % 2 else rng.normal(size=3).tolist()
        for n in range(300)
    }
    embeddings_df = create_documents_df(
        tight_spark, list(vectors.items()), EMBEDDING_SCHEMA
    )
    index = neighbours.build_index(embeddings_df, block_rows=16)
    assert max(collect_sorted_tuples(index.blocks, "size(entries)")) < (40,)
    actual = collect_sorted_tuples(
        neighbours.search(
            index, embeddings_df.filter("vec_id < 6"), 4, candidates=300
        ).drop("cell")
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], abs=1e-14))
        for row in brute_force_neighbours(vectors, range(6), 4)
    ]


def test_ignores_invalid_vectors_and_pads_short_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_vector_rows = [
        (10, [1.0]),
        (10, [1.0]),
        (11, [3e300, 4e300]),
        (12, [0.0, 0.0, 1e-300]),
        (None, [1.0]),
    ]
    embeddings_df = create_documents_df(
        spark, [*enumerate(invalid_vectors), *valid_vector_rows], EMBEDDING_SCHEMA
    )
    neighbours_df = neighbours.search(
        neighbours.build_index(embeddings_df), embeddings_df, 5, candidates=0
    )
    assert collect_sorted_tuples(
        neighbours_df, "query_id", "rank", "vec_id", "round(score, 9)"
    ) == [
        (10, 1, 11, 0.6),
        (10, 2, 12, 0),
        (11, 1, 10, 0.6),
        (11, 2, 12, 0),
        (12, 1, 10, 0),
        (12, 2, 11, 0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    index = neighbours.build_index(create_documents_df(spark, [], EMBEDDING_SCHEMA))
    query_df = create_documents_df(spark, [(1, [1.0, 2.0, 3.0])], EMBEDDING_SCHEMA)
    assert neighbours.search(
        index, query_df, 5, neighbours.estimate_candidates_for_recall(index, 5)
    ).isEmpty()


def test_query_reaches_target_recall_on_sample(spark, sample_dir):
    vectors = dict(read_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    expected = list(
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
        )
    )
    actual = collect_sorted_tuples(queries.nearest_neighbours(spark, sample_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
