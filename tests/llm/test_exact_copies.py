from collections import defaultdict
from hashlib import sha256

import pytest

from starmart.llm import plain_sql, queries
from starmart.llm.exact_copies import (
    chunk_documents,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    in_order,
    generate_text,
)
from tests.rows import collect_sorted_tuples

LONG_TEXT = generate_text("long", 20_000)
TEXTS = [
    "a. b.",
    "A. B.",
    " b.a.",
    "a.  b.",
    "É",
    "é",
    "K",
    "K",
    "." * 3000,
    "." * 3001,
    "x" * 999,
    "X" * 999,
]
ROWS = [
    *enumerate(
        [
            *TEXTS,
            LONG_TEXT,
            LONG_TEXT.title(),
            LONG_TEXT[:-1] + "?",
            *(generate_text(n % 7, 30) for n in range(30)),
        ]
    ),
    *EDGE_CASE_ROWS,
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in in_order(rows):
        groups[(text or "").encode().lower()].append(doc_id)
    return groups


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_matches_full_text_comparison_despite_hash_collisions(tight_spark, hash_bits):
    duplicates_df = find_exact_duplicates(
        create_documents_df(tight_spark, ROWS), chunk_bytes=64, hash_bits=hash_bits
    )
    assert collect_sorted_tuples(duplicates_df.drop("doc_key")) == in_order(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1], sha256(text).hexdigest())
        for text, ids in group_duplicates(ROWS).items()
        for doc_id in ids
    )


def test_chunks_reconstruct_text_and_edits_change_few_chunks(spark):
    rows = [
        (1, LONG_TEXT),
        (2, f"a new opening {LONG_TEXT}"),
        (3, "😀 no stop " * 20_000),
        (4, None),
    ]
    (
        (_, text, original_chunks),
        (_, _, edited_chunks),
        (_, undelimited_text, undelimited_chunks),
        (_, _, null_text_chunks),
    ) = collect_sorted_tuples(
        chunk_documents(create_documents_df(spark, rows), 512),
        "doc_key.doc_id",
        "text",
        "chunks",
    )
    assert (
        "".join(original_chunks) == text
        and "".join(undelimited_chunks) == undelimited_text
        and null_text_chunks == []
    )
    assert (
        256 < len(text) / len(original_chunks) < 1024
        and max(map(len, undelimited_chunks)) <= 2**16
    )
    assert len(set(edited_chunks) - set(original_chunks)) <= 2


def test_keeps_one_unchanged_row_per_duplicate_group(spark):
    documents_df = create_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert set(collect_sorted_tuples(deduplicated_df)) < set(
        collect_sorted_tuples(documents_df)
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == in_order(
        ids[-1:] for ids in group_duplicates(ROWS).values()
    )
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(plain_sql.EXACT_DUPLICATE_GROUPS, sample_dir, ["documents"])
    assert_same_table(queries.exact_copy_groups(spark, sample_dir), expected)
