"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within the Hamming radius exactly when some variant is within half the radius of both. Each
fingerprint therefore emits all its variants (2,081 for a radius of 4), and equal variants are grouped.

Variants are shuffled into cells by bit prefix. All variants of a fingerprint with the same prefix are shuffled
as one row, which the receiving task expands. To handle skew from large clusters of near-duplicates, a cell that
is too large for one task is split on a longer prefix. Colliding fingerprints are linked to one representative
rather than pairwise.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from starmart.llm.documents import (
    DOC_KEY_TYPE,
    filter_documents_by_key,
    select_keyed_texts,
)
from starmart.llm.tasks import flat_map_rows, release_unused_memory, distribute_package
from starmart.operators.components import connected_components
from starmart.operators.constraints import collect_metrics
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    skew_join,
    union_all,
)
from starmart.storage.scratch import stage

_BITS = 64
_STEP_BITS = 4
# Each fingerprint explodes into dozens or hundreds of rows, so partitions are much smaller than input size suggests.
_FINGERPRINTS_PER_TASK = 50_000
_HASHES_PER_BATCH = 65_536
# Matches the seed of Spark's `xxhash64`, so that shingle hashes can be reproduced in SQL.
_SEED = 42


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return `doc_key, doc_id, fingerprint, component_id` and a `kept` flag for every row.

    Documents are connected when their fingerprints differ in at most `radius` bits. `component_id` is the
    smallest id in the connected component (nulls last), and that document is kept. Texts without words all
    have fingerprint 0, and duplicate rows get the same result.
    """
    fingerprints = stage(compute_fingerprints(documents, shingle_words))
    first_docs = stage(
        aggregate_by(
            fingerprints,
            ["fingerprint"],
            first="min(struct(doc_key.doc_id IS NULL AS last, doc_key))",
        )
    )
    labels = connected_components(
        stage(find_near_duplicate_edges(first_docs, radius)), "a", "b"
    ).toDF("fingerprint", "component")
    members = stage(first_docs.join(labels, "fingerprint"))
    with_leaders = skew_join(
        members,
        aggregate_by(members, ["component"], leader="min(first)"),
        ["component"],
    )
    assignments = first_docs.join(
        with_leaders.select("fingerprint", "leader"), "fingerprint", "left"
    )
    canonical_keys = assignments.selectExpr(
        "fingerprint", "coalesce(leader, first).doc_key AS keeper"
    )
    return skew_join(fingerprints, canonical_keys, ["fingerprint"]).selectExpr(
        "doc_key",
        "doc_key.doc_id",
        "fingerprint",
        "keeper.doc_id AS component_id",
        "doc_key = keeper AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return exactly one unmodified row for each component found by `find_near_duplicates`."""
    return filter_documents_by_key(
        documents, find_near_duplicates(documents, shingle_words, radius).filter("kept")
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `doc_key` and a 64-bit SimHash `fingerprint`: the bits set in more than half of the shingle hashes.

    ASCII letters are lowercased first. A text with fewer than `shingle_words` words is treated as one shingle.
    """

    def compute_simhash(doc_key: dict, text: bytes) -> Iterator[tuple]:
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
        yield doc_key, np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()

    texts = select_keyed_texts(documents).selectExpr("doc_key", "binary(text)")
    return flat_map_rows(
        texts, compute_simhash, f"doc_key {DOC_KEY_TYPE}, fingerprint bigint"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = 4, max_cell_variants: int = 2_500_000
) -> DataFrame:
    """Return edges `a, b` that give the same connected components as all fingerprint pairs within the radius.

    `fingerprint` values must be distinct. `max_cell_variants` caps what a task expands at once and only affects performance.
    """
    distribute_package(fingerprints.sparkSession)
    flips = (radius + 1) // 2
    n_fingerprints = fingerprints.count()
    n_partitions = max(
        n_fingerprints // _FINGERPRINTS_PER_TASK,
        fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    df = fingerprints.repartition(n_partitions, "fingerprint").selectExpr(
        "fingerprint", "0L AS prefix", f"{flips} AS spare"
    )
    depth, cell_size, cells = 0, n_fingerprints * _hamming_ball_size(_BITS, flips), []
    while cell_size is not None:
        steps = math.ceil(math.log2(max(cell_size / max_cell_variants, 2)) / _STEP_BITS)
        for _ in range(min(steps, (_BITS - depth) // _STEP_BITS)):
            df, depth = _expand_prefixes(df, depth, flips), depth + _STEP_BITS
        ball_sizes = ", ".join(
            f"{_hamming_ball_size(_BITS - depth, budget)}L"
            for budget in range(flips + 1)
        )
        cell_sizes = aggregate_by(
            df, ["prefix"], load=f"sum(array({ball_sizes})[spare])"
        )
        oversized = stage(
            cell_sizes.filter(f"load > {max_cell_variants} AND {depth} < {_BITS}")
        )
        cell_size = collect_metrics(oversized, {"load": "min(load)"})["load"]
        cells.append(
            with_columns(
                df if cell_size is None else df.join(oversized, "prefix", "left_anti"),
                depth=str(depth),
            )
        )
        df = df.join(oversized, "prefix", "left_semi")
    grouped = union_all(cells).groupBy("depth", "prefix")
    return grouped.applyInArrow(
        lambda cell: _build_cell_edges(cell, radius), "a bigint, b bigint"
    ).distinct()


def _hamming_ball_size(bits: int, flips: int) -> int:
    return sum(math.comb(bits, count) for count in range(flips + 1))


@cache
def _bit_flip_masks(bits: int, flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most `flips` of the lowest `bits` bits."""
    position_sets = (
        positions
        for count in range(flips + 1)
        for positions in combinations(range(bits), count)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in position_sets], np.uint64
    )


def _expand_prefixes(df: DataFrame, depth: int, flips: int) -> DataFrame:
    """Extend each `depth`-bit prefix by one step, in every way allowed by its remaining flip budget (`spare`)."""
    masks = ", ".join(
        f"array({', '.join(map(str, _bit_flip_masks(_STEP_BITS, budget)))})"
        for budget in range(flips + 1)
    )
    next_bits = f"shiftrightunsigned(fingerprint, {_BITS - depth - _STEP_BITS}) & {2**_STEP_BITS - 1}"
    extended_prefix = f"shiftleft(prefix, {_STEP_BITS}) | (({next_bits}) ^ mask)"
    exploded = with_columns(df, mask=f"explode(array({masks})[spare])")
    return exploded.selectExpr(
        "fingerprint",
        f"{extended_prefix} AS prefix",
        "spare - bit_count(mask) AS spare",
    )


def _build_cell_edges(cell: pa.Table, radius: int) -> pa.Table:
    """Verify a cell's distinct candidate pairs, and link each fingerprint to the smallest one in its component."""
    cell = cell.sort_by("fingerprint")
    fingerprints = cell["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    left, right = _colliding_pairs(
        bits, cell["spare"].to_numpy(), _BITS - cell["depth"][0].as_py()
    )
    release_unused_memory()
    within_radius = np.bitwise_count(bits[left] ^ bits[right]) <= radius
    representatives = fingerprints[
        _component_roots(len(fingerprints), left[within_radius], right[within_radius])
    ]
    return pa.table({"a": representatives, "b": fingerprints}).filter(
        representatives != fingerprints
    )


def _colliding_pairs(
    fingerprints: np.ndarray, flip_budgets: np.ndarray, suffix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate a cell's variants, and pair each row that emits a shared variant with the row closest to that variant."""
    suffixes = fingerprints & np.uint64((1 << suffix_bits) - 1)
    budget_order = np.argsort(flip_budgets, kind="stable")
    balls = [
        _bit_flip_masks(suffix_bits, budget) for budget in range(flip_budgets.max() + 1)
    ]
    variants = np.concatenate(
        [
            (suffixes[flip_budgets == budget, None] ^ ball).ravel()
            for budget, ball in enumerate(balls)
        ]
    )
    end_offsets = np.cumsum(np.array(list(map(len, balls)))[flip_budgets[budget_order]])

    collisions = _duplicate_indices(variants)
    variants = variants[collisions]
    row_indices = budget_order[np.searchsorted(end_offsets, collisions, "right")]
    closest_first = np.lexsort(
        (
            np.bitwise_count(suffixes[row_indices] ^ variants)
            - flip_budgets[row_indices],
            variants,
        )
    )
    variants = variants[closest_first]
    row_indices = row_indices[closest_first]
    closest_indices = row_indices[np.searchsorted(variants, variants)]
    return np.divmod(
        np.unique(closest_indices * len(fingerprints) + row_indices), len(fingerprints)
    )


def _duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once."""
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    return np.flatnonzero(
        pc.is_in(pa.array(values), pa.array(duplicates)).to_numpy(zero_copy_only=False)
    )


def _component_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, so that a cell emits only one edge per member."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
