import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from starmart.llm import queries
from starmart.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    in_order,
    generate_text,
    read_rows,
)
from tests.rows import create_df, collect_sorted_tuples


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    bit_columns = zip(
        *(f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(shingles))) for column in bit_columns
        ),
        2,
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_clusters(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {bits for _, bits in fingerprints}
    components = find_components(
        distinct_fingerprints, find_pairs_within_radius(distinct_fingerprints, 4)
    )
    for doc_id, bits in fingerprints:
        member_ids = (
            other_id
            for other_id, other_bits in fingerprints
            if other_bits in components[bits] and other_id is not None
        )
        yield doc_id, f"{bits:016x}", min(member_ids, default=None)


@pytest.mark.parametrize(
    "radius, cell_variants", [(4, 10**7), (4, 20_000), (3, 10**5), (0, 10**7)]
)
def test_edges_yield_same_components_as_all_pairs_within_radius(
    tight_spark, radius, cell_variants
):
    rng = random.Random(radius)
    fingerprints = {0, 2**63, 2**64 - 1}
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(3 if centre else 120):
            fingerprints.add(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randrange(5 if centre else 7))
                )
            )
    signed_fingerprints = [bits - (bits >> 63 << 64) for bits in fingerprints]
    edges = collect_sorted_tuples(
        find_near_duplicate_edges(
            create_df(
                tight_spark, "fingerprint bigint", list(zip(signed_fingerprints))
            ),
            radius,
            cell_variants,
        )
    )
    assert find_components(signed_fingerprints, edges) == find_components(
        signed_fingerprints, find_pairs_within_radius(signed_fingerprints, radius)
    )


def test_handles_edge_case_rows_long_texts_and_many_near_duplicates(tight_spark):
    base_text = generate_text("base", 1500)
    long_text = generate_text("long", 80_000)
    rows = [(n, f"{base_text} {generate_text(n, n % 12)}") for n in range(60)] + [
        (n, generate_text(n, n % 7)) for n in range(60, 100)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (200, long_text),
        (201, f"{long_text.title()} and more"),
        (None, base_text),
    ]
    documents_df = create_documents_df(tight_spark, rows)
    expected = in_order(brute_force_clusters(rows))
    duplicates_df = find_near_duplicates(documents_df)
    assert (
        collect_sorted_tuples(
            duplicates_df,
            "doc_id",
            "format_string('%016x', fingerprint)",
            "component_id",
        )
        == expected
    )

    deduplicated_df = drop_near_duplicates(documents_df)
    assert set(collect_sorted_tuples(deduplicated_df)) < set(
        collect_sorted_tuples(documents_df)
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == in_order(
        [doc_id] for doc_id, _, component_id in set(expected) if doc_id == component_id
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    expected = in_order(
        brute_force_clusters(read_rows(sample_dir, "documents", "doc_id", "text"))
    )
    assert (
        collect_sorted_tuples(queries.near_copy_groups(spark, sample_dir)) == expected
    )
