"""Pack documents into few training sequences without splitting any document that fits in one.

Pieces are ranked by length and assigned round-robin to groups (the `hand` column), so that each group has
a bounded size and the same length distribution as the corpus. Each group is packed by bin completion.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm import bin_completion
from starmart.llm.documents import select_keyed_texts
from starmart.llm.tasks import flat_map_batches, distribute_package
from starmart.llm.tokens import ID_TYPE, Vocabulary
from starmart.operators.constraints import collect_metrics
from starmart.operators.keys import assign_keys
from starmart.operators.relational import with_columns, aggregate_by
from starmart.storage.scratch import stage


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns the columns `doc_id, piece, start, length, ids`. Empty or null text yields one piece containing
    only the end token ID. Input rows are not deduplicated.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        bytes_per_id = ID_TYPE.itemsize
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), vocabulary.encode(batch["text"])
        ):
            for piece_index, start in enumerate(
                range(0, len(ids) // bytes_per_id, capacity)
            ):
                piece_bytes = ids[
                    start * bytes_per_id : (start + capacity) * bytes_per_id
                ]
                yield doc_id, piece_index, start, len(
                    piece_bytes
                ) // bytes_per_id, piece_bytes

    texts_df = select_keyed_texts(documents).select("doc_id", "text")
    return flat_map_batches(
        texts_df,
        tokenize_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    hand_size: int = 8192,
    steps_per_piece: int = 30,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    Each `length` must be between 1 and `capacity`. Other columns are preserved and used as tiebreakers, so
    the result is deterministic. Every row is packed, including duplicates. `hand_size` limits the number of
    pieces per group; each group produces at most one nearly empty sequence. `steps_per_piece` limits only
    the search for an improvement over best-fit packing.
    """
    distribute_package(pieces.sparkSession)
    input_df = pieces.drop("sequence_id", "offset")
    staged_df = stage(
        input_df.selectExpr("CAST(length AS bigint) AS length", "struct(*) AS piece")
    )
    is_valid_length = f"coalesce(length BETWEEN 1 AND {capacity}, false)"
    counts = collect_metrics(
        staged_df, {"all": "count(*)", "unfit": f"count_if(NOT {is_valid_length})"}
    )
    if counts["unfit"]:
        raise ValueError(
            f"{counts['unfit']} pieces have no length from 1 to {capacity}"
        )
    num_groups = max(1, -(-counts["all"] // hand_size))

    ranked_df = assign_keys(staged_df, "rank", ["length", "piece"], start=0)
    bucketed_df = with_columns(
        ranked_df, hand=f"rank % {num_groups}", sequence_id="0L", offset="0L"
    )
    pack_fn = partial(_pack_group, capacity=capacity, steps_per_piece=steps_per_piece)
    packed_df = bucketed_df.groupBy("hand").applyInArrow(
        lambda group: pack_fn(group), bucketed_df.schema
    )
    return packed_df.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into one row per sequence with `ids`, `doc_ids` and `lengths`."""
    sorted_parts_expr = "array_sort(collect_list(struct(offset, doc_id, length, ids)))"
    return aggregate_by(packed_df, ["sequence_id"], parts=sorted_parts_expr).selectExpr(
        "sequence_id",
        "aggregate(parts, X'', (whole, part) -> concat(whole, part.ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )


def _pack_group(hand: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Pack one group of pieces. Each sequence's ID is the rank of its first piece, which is unique across groups."""
    hand = hand.sort_by("rank")
    lengths = hand["length"].to_pylist()
    ranks = hand["rank"].to_numpy()
    indices_by_length = defaultdict(list)
    for row_index, length in enumerate(lengths):
        indices_by_length[length].append(row_index)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for piece_lengths in bin_completion.pack(
        lengths, capacity, steps_per_piece * len(lengths)
    ):
        row_indices = [indices_by_length[length].pop() for length in piece_lengths]
        sequence_ids[row_indices] = ranks[row_indices[0]]
        offsets[row_indices] = np.cumsum(piece_lengths) - piece_lengths
    base_table = hand.drop_columns(["sequence_id", "offset"])
    return base_table.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
