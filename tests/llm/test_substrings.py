import random

import pytest

from starmart.llm import plain_sql, queries
from starmart.llm.substrings import find_duplicate_spans, remove_duplicate_spans
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    in_order,
    generate_text,
)
from tests.rows import collect_sorted_tuples


def brute_force_deduplicate(rows, window_size):
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, words in in_order(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            min_doc_id_by_window.setdefault(
                tuple(words[start : start + window_size]), doc_id
            )
    for doc_id, words in tokenized_rows:
        starts = range(len(words) - window_size + 1) if doc_id is not None else []
        duplicate_starts = (
            start
            for start in starts
            if min_doc_id_by_window[tuple(words[start : start + window_size])] < doc_id
        )
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window_size)
        }
        yield doc_id, [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ], len(words), len(removed_positions)


def run_deduplication(spark, rows, **options):
    documents_df = create_documents_df(spark, rows)
    deduplicated_rows = remove_duplicate_spans(
        documents_df, find_duplicate_spans(documents_df, **options)
    ).collect()
    return in_order(
        (row.doc_id, row.text.encode().split(), row.n_words, row.n_removed)
        for row in deduplicated_rows
    )


@pytest.mark.parametrize("size, anchor", [(8, 2), (3, 3)])
def test_matches_brute_force_with_many_false_positive_anchor_matches(
    tight_spark, size, anchor
):
    rng = random.Random(size)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("aab", k=rng.randrange(40))))
        for _ in range(60)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (None, rows[1][1]),
        (70, "x " * 30),
        (71, "x\n" * 30),
    ]
    assert run_deduplication(
        tight_spark, rows, min_words=size, anchor_words=anchor
    ) == in_order(brute_force_deduplicate(rows, size))


def test_removes_only_duplicate_spans_of_at_least_fifty_words(spark):
    passage = generate_text("passage", 120).split()
    words_by_doc_id = {
        1: passage[:49],
        2: passage[:50],
        3: ["\tkeep\n", *passage[:50], "\n", "this\n\ntoo "],
        4: passage + passage,
        5: ["x", *passage, "y", *passage[30:80], "z"],
    }
    documents_df = create_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_doc_id.items()]
    )
    spans_df = find_duplicate_spans(documents_df)
    expected_spans = [
        (3, 1, 51, 2),
        (4, 0, 50, 2),
        (4, 120, 170, 2),
        (5, 1, 121, 2),
        (5, 122, 172, 4),
    ]
    assert collect_sorted_tuples(spans_df.drop("doc_key")) == expected_spans
    assert collect_sorted_tuples(
        remove_duplicate_spans(documents_df, spans_df).filter("doc_id = 3")
    ) == [(3, "\tkeep\n this\n\ntoo ", 53, 50)]


def test_handles_long_texts_and_widely_shared_passage(spark):
    long_text = generate_text("long", 150_000)
    shared_passage = generate_text("common", 70)
    rows = [(1, long_text), (2, f"new {long_text[len(long_text) // 3 :]} end")]
    rows += [
        (
            n,
            f"{generate_text(n, n % 40, vocabulary=2)} {shared_passage} {generate_text(-n, 30, vocabulary=2)}",
        )
        for n in range(3, 200)
    ]
    assert run_deduplication(spark, rows) == in_order(brute_force_deduplicate(rows, 50))


def test_empty_input_returns_no_rows(spark):
    assert run_deduplication(spark, []) == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(plain_sql.REPEATED_PASSAGES, sample_dir, ["documents"])
    assert_same_table(queries.repeated_passages(spark, sample_dir), expected)
