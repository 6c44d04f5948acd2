import random
import zlib
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import packing, queries
from starmart.llm.bin_completion import best_fit_decreasing, bin_count_lower_bound, pack
from starmart.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    in_order,
    generate_text,
    read_rows,
)
from tests.rows import create_df, collect_sorted_tuples


def encode_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def brute_force_min_bins(sizes, capacity):
    @cache
    def min_bins_and_last_load(packed_mask):
        if not packed_mask:
            return 0, capacity
        previous_states = (
            (*min_bins_and_last_load(packed_mask ^ 1 << n), size)
            for n, size in enumerate(sizes)
            if packed_mask >> n & 1
        )
        return min(
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for bins, load, size in previous_states
        )

    return min_bins_and_last_load(2 ** len(sizes) - 1)[0]


def assert_contiguous_packing(packed_rows, capacity):
    sequence_lengths = {}
    for sequence_id, offset, length in sorted(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    ):
        assert (
            offset == sequence_lengths.get(sequence_id, 0)
            and offset + length <= capacity
        )
        sequence_lengths[sequence_id] = offset + length
    return len(sequence_lengths)


def test_bin_completion_is_optimal_and_often_beats_best_fit():
    rng, improved_count = random.Random(0), 0
    for _ in range(400):
        low, high = rng.choice([(1, 60), (10, 30), (14, 24)])
        sizes = [rng.randint(low, high) for _ in range(rng.randrange(12))]
        bins = pack(sizes, 60, steps=10**6)
        assert sorted(chain(*bins)) == sorted(sizes) and all(
            sum(bin_items) <= 60 for bin_items in bins
        )
        assert (
            bin_count_lower_bound(sizes, 60)
            <= len(bins)
            == brute_force_min_bins(sizes, 60)
        )
        improved_count += len(bins) < len(best_fit_decreasing(sizes, 60))
    assert improved_count > 10


@pytest.mark.parametrize("steps", [0, 1, 50, 100_000])
def test_packs_all_items_when_step_budget_is_exhausted(steps):
    rng = random.Random(1)
    sizes = [rng.randint(400, 1000) for _ in range(3000)]
    bins = pack(sizes, 2048, steps)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit_decreasing(sizes, 2048)) - 20 * (steps == 100_000)


def test_per_word_encoding_matches_full_text_encoding(word_tokenizer, encode):
    rng = random.Random(2)
    fragments = [
        *" \t\n\x0b\x0c\r\x01\x1c\x85\xa0 ́aZ9'.!ΣİßÉ😀",
        "'s",
        "'ll",
        "<|endoftext|>",
        "word",
        "e",
    ]
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [
        "".join(rng.choices(fragments, k=30)) for _ in range(500)
    ]
    for _ in range(2):
        actual = Vocabulary(word_tokenizer, 7, by_word=True).encode(
            pa.array(["skipped", *texts])[1:]
        )
        assert list(actual) == [encode_token_ids([*encode(text), 7]) for text in texts]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        Vocabulary(f"{tokenizer_dir}/byte_bpe_50k.json", 0, by_word=True).encode(
            pa.array(["text"])
        )


def test_packed_sequences_contain_every_document_piece(
    tight_spark, word_tokenizer, encode
):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, n % 30)) for n in range(150)),
        (200, generate_text("long", 5000)),
        (201, "a " * 63),
    ]
    rows += [(202, "a third of all rows")] * 80
    pieces_df = packing.tokenize_into_pieces(
        create_documents_df(tight_spark, rows),
        Vocabulary(word_tokenizer, 0),
        capacity=64,
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=64, hand_size=200)
    packed_rows = packed_df.collect()

    encoded = [(doc_id, [*encode(text), 0]) for doc_id, text in rows]
    expected_pieces = [
        (n, start // 64, start, encode_token_ids(ids[start : start + 64]))
        for n, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert in_order(
        (row.doc_id, row.piece, row.start, row.ids) for row in packed_rows
    ) == in_order(expected_pieces)
    assert (
        assert_contiguous_packing(packed_rows, 64)
        <= bin_count_lower_bound([row.length for row in packed_rows], 64) + 4
    )
    sequences = dict(
        collect_sorted_tuples(
            packing.assemble_sequences(packed_df), "sequence_id", "ids"
        )
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark, tokenizer_dir):
    assert queries.build_packing_plan(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            create_df(spark, "length int", [(5,), (11,), (None,)]), capacity=10
        )


def test_sequence_count_matches_lower_bound_on_sample(spark, sample_dir, encode):
    packed_rows = queries.packed_sequences(spark, sample_dir).collect()
    encoded = {
        doc_id: [*encode(text), 0]
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    pieces = (
        (n, start, ids[start : start + 2048])
        for n, ids in encoded.items()
        for start in range(0, len(ids), 2048)
    )
    expected = sorted(
        (doc_id, start, zlib.crc32(encode_token_ids(ids)))
        for doc_id, start, ids in pieces
    )
    assert (
        sorted((row.doc_id, row.start, row.ids_crc32) for row in packed_rows)
        == expected
    )
    assert assert_contiguous_packing(packed_rows, 2048) == bin_count_lower_bound(
        [row.length for row in packed_rows], 2048
    )
