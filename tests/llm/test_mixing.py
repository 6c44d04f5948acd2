from collections import Counter

import pytest

from starmart.llm import queries
from starmart.llm.mixing import mix_sources, resample_documents
from starmart.llm.offsets import with_offsets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_rows,
)
from tests.rows import collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def expected_targets(rows):
    """Allocate the word budget by source weight, redistributing any excess over the per-source caps."""
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len((text or "").encode().split())
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining = dict.fromkeys(word_counts, 0.0), 1.5 * word_counts.total()
    while remaining > 1e-9:
        sources_below_cap = [
            source
            for source in word_counts
            if targets[source] < 2 * word_counts[source]
        ]
        allocations = {
            source: remaining
            * weights[source]
            / sum(map(weights.get, sources_below_cap))
            for source in sources_below_cap
        }
        targets |= {
            source: min(targets[source] + allocation, 2 * word_counts[source])
            for source, allocation in allocations.items()
        }
        remaining = 1.5 * word_counts.total() - sum(targets.values())
    return targets


def assert_meets_targets(mix_rows, rows):
    targets = expected_targets(rows)
    totals = Counter()
    assert len(mix_rows) == len(rows)
    for row in mix_rows:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 2 * row.size
        )
        totals[row.source] += row.taken
    assert all(
        abs(totals[source] - target) <= 0.5 + 1e-6 for source, target in targets.items()
    )


def test_offsets_are_prefix_sums_with_duplicate_sort_keys(tight_spark):
    keys_df = tight_spark.range(0, 90, numPartitions=9).selectExpr(
        "greatest(id, 60) AS key"
    )
    actual = collect_sorted_tuples(
        with_offsets(keys_df, ["key"], place="1", before="key")
    )
    keys = [key for key, _, _ in actual]
    assert actual == [(key, index, sum(keys[:index])) for index, key in enumerate(keys)]


def test_edge_case_rows_and_skewed_sources_meet_targets_regardless_of_data_layout(
    spark, tight_spark
):
    sources = ["big"] * 6 + ["B", "a", "", "é", None, "￿", "😀"]
    rows = [
        (n, generate_text(n, n % 50), sources[n % len(sources)]) for n in range(200)
    ]
    rows += [
        *((*row, "a") for row in EDGE_CASE_ROWS),
        (300, generate_text("long", 30_000), "big"),
        (301, None, "wordless"),
    ]
    mix_df = queries.build_training_mix(
        create_documents_df(tight_spark, rows, DOCUMENT_SCHEMA)
    ).documents
    assert_meets_targets(mix_df.collect(), rows)
    reordered_mix_df = queries.build_training_mix(
        create_documents_df(spark, rows[::-1], DOCUMENT_SCHEMA)
    ).documents
    assert collect_sorted_tuples(
        reordered_mix_df.drop("doc_key")
    ) == collect_sorted_tuples(mix_df.drop("doc_key"))


def test_every_schedule_prefix_preserves_source_proportions(spark):
    rows = [
        (n, generate_text(n, 40), ("x", "y", None, "unwanted")[n % 4])
        for n in range(400)
    ]
    documents_df = create_documents_df(spark, rows, DOCUMENT_SCHEMA)
    shares = {"x": 0.6, "y": 0.3, None: 0.1}
    mix = mix_sources(documents_df, shares, volume=0.75, max_epochs=3, block_words=25)
    schedule = sorted(mix.schedule.collect(), key=lambda row: (row.slot, row.offset))
    words_by_source = Counter()
    words_by_slot = Counter()
    words_by_doc_epoch = Counter()
    for row in schedule:
        assert (row.offset, row.first_word) == (
            words_by_slot[row.slot],
            words_by_doc_epoch[row.doc_id, row.epoch],
        )
        for counter, key in (
            (words_by_source, row.source),
            (words_by_slot, row.slot),
            (words_by_doc_epoch, (row.doc_id, row.epoch)),
        ):
            counter[key] += row.words
        assert all(
            abs(words_by_source[source] - share * words_by_source.total()) <= 4 * 25
            for source, share in shares.items()
        )
    assert set(words_by_slot.values()) == {25} and words_by_source == {
        "x": 7200,
        "y": 3600,
        None: 1200,
    }
    scheduled_ids = [row.doc_id for row in schedule if row.source == "y"]
    assert scheduled_ids != sorted(scheduled_ids)

    resampled_df = resample_documents(documents_df, mix)
    assert set(collect_sorted_tuples(resampled_df)) < set(
        collect_sorted_tuples(documents_df)
    )
    assert Counter(row.source for row in resampled_df.collect()) == {
        "x": 180,
        "y": 90,
        None: 30,
    }


def test_empty_input_returns_no_rows(spark):
    documents_df = create_documents_df(spark, [], DOCUMENT_SCHEMA)
    assert resample_documents(
        documents_df, queries.build_training_mix(documents_df)
    ).isEmpty()


def test_query_meets_targets_on_sample(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), rows)
