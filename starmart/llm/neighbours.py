"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Entries are ordered by cell and split into blocks of roughly equal size, so a large cell spans many blocks.
Queries probe the cells, nearest first, and are routed in batches to the blocks containing those cells,
where the entries are reranked using their original vectors.

Input tables have `vec_id` and `embedding` columns. A row is dropped if its id is null, or if its vector is
null, zero, or has a null or non-finite component. Rows are deduplicated by id, keeping the smallest
vector. Vectors shorter than the longest are zero-padded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.multi_index import (
    Quantiser,
    cells_by_distance,
    l2_norms,
    rescale_vectors,
    l2_normalize,
)
from starmart.llm.tasks import map_batches
from starmart.operators.constraints import collect_metrics
from starmart.operators.relational import aggregate_by, skew_join, top_n_per_group
from starmart.storage.scratch import stage

_ENTRIES_PER_CELL = 8
# Limits the cell size table, which is sent to every task, to 2 MB.
_MAX_CENTROIDS = 512
# Maximum queries per batch. Batches are smaller if their total cell probes would exceed _VISITS_PER_BATCH.
_QUERIES_PER_BATCH = 256
_VISITS_PER_BATCH = 2_000_000
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CellLayout:
    """Mapping from each cell's entries to the blocks that store them."""

    quantiser: Quantiser
    width: int
    cell_sizes: np.ndarray
    block_rows: int

    @property
    def entries(self) -> int:
        return int(self.cell_sizes.sum())

    def block_of(self, cells: np.ndarray, offsets: np.ndarray | int) -> np.ndarray:
        """Return the block ids for the given offsets within the given cells."""
        return (
            (np.cumsum(self.cell_sizes) - self.cell_sizes)[cells] + offsets
        ) // self.block_rows


@dataclass(frozen=True)
class VectorIndex:
    """An inverted multi-index. `vectors` holds the valid rows, each of which appears once in `blocks`."""

    layout: CellLayout
    vectors: DataFrame
    blocks: DataFrame


def build_index(
    embeddings: DataFrame, sample_rows: int = 16_384, block_rows: int = 2048
) -> VectorIndex:
    """Index every vector. The codebooks are fitted on at most `sample_rows` vectors, sampled by a hash of the id."""
    vectors = stage(_filter_valid_embeddings(embeddings))
    metrics = collect_metrics(
        vectors, {"rows": "count(*)", "length": "coalesce(max(size(embedding)), 1)"}
    )
    width = metrics["length"] + metrics["length"] % 2
    sample = _to_padded_matrix(
        _sample_vectors(vectors, sample_rows, seed=0)
        .toArrow()["embedding"]
        .combine_chunks(),
        width,
    )
    num_centroids = min(
        math.isqrt(metrics["rows"] // _ENTRIES_PER_CELL) + 1,
        _MAX_CENTROIDS,
        len(sample),
    )
    quantiser = (
        Quantiser.fit(l2_normalize(sample), num_centroids)
        if num_centroids
        else Quantiser.fit(np.zeros((1, width)), 1)
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(
                    quantiser.cells(
                        l2_normalize(_to_padded_matrix(batch["embedding"], width))
                    )
                ),
            )

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in assign_cells(batches):
            cells = batch["cell"].to_numpy()
            offsets = batch["draw"].to_numpy() % cell_sizes[cells]
            yield batch.append_column(
                "block", pa.array(layout.block_of(cells, offsets))
            )

    hashed = vectors.selectExpr("*", "xxhash64(vec_id) AS draw")
    schema = f"vec_id bigint, embedding {dict(vectors.dtypes)['embedding']}, draw bigint, cell bigint"
    cell_sizes = np.zeros(quantiser.size**2, np.int64)
    for cell, count in (
        map_batches(hashed, assign_cells, schema).groupBy("cell").count().collect()
    ):
        cell_sizes[cell] = count
    layout = CellLayout(quantiser, width, cell_sizes, block_rows)
    assigned = map_batches(hashed, assign_blocks, f"{schema}, block bigint")
    blocks = aggregate_by(
        assigned,
        ["block"],
        entries="sort_array(collect_list(struct(cell, vec_id, embedding)))",
    )
    return VectorIndex(layout, vectors, stage(blocks))


def search(
    index: VectorIndex, queries: DataFrame, neighbours: int, candidates: int
) -> DataFrame:
    """Return each query's approximate nearest neighbours, excluding itself: `query_id, rank, vec_id, score, cell`.

    A query probes whole cells until the number of entries scanned exceeds both `candidates` and
    `neighbours`. The score is the cosine similarity in double precision; ties go to the smaller id.
    """
    return _search(index, _filter_valid_embeddings(queries), neighbours, candidates)


def estimate_candidates_for_recall(
    index: VectorIndex, neighbours: int, recall: float = 0.97, num_queries: int = 200
) -> int:
    """Estimate how many entries a query must scan to reach the target `recall`.

    Runs an exact search for up to `num_queries` indexed vectors and records how many entries are scanned
    before each true neighbour's cell. Clustered vectors need few entries; uniformly distributed ones need many.
    """
    layout = index.layout
    sample_queries = stage(_sample_vectors(index.vectors, num_queries, seed=1))
    ground_truth = _search(index, sample_queries, neighbours, layout.entries).toArrow()
    query_table = sample_queries.toArrow()
    scan_depths = [0]
    distances = layout.quantiser.half_distances(
        l2_normalize(
            _to_padded_matrix(query_table["embedding"].combine_chunks(), layout.width)
        )
    )
    for query_id, left_dists, right_dists in zip(
        query_table["vec_id"].to_pylist(), *distances
    ):
        cell_dists = np.add.outer(left_dists, right_dists).ravel()
        for cell in ground_truth["cell"].to_numpy()[
            ground_truth["query_id"].to_numpy() == query_id
        ]:
            scan_depths.append(layout.cell_sizes[cell_dists < cell_dists[cell]].sum())
    return int(np.quantile(scan_depths, recall, method="higher"))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_embeddings = embeddings.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return aggregate_by(
        valid_embeddings,
        ["CAST(vec_id AS bigint) AS vec_id"],
        embedding="min(embedding)",
    )


def _sample_vectors(vectors: DataFrame, num_rows: int, seed: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(num_rows)


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a rescaled matrix of doubles, zero-padded to at least `width` columns."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return rescale_vectors(matrix)


def _search(
    index: VectorIndex, queries: DataFrame, neighbours: int, candidates: int
) -> DataFrame:
    route = partial(
        _route_queries, layout=index.layout, candidates=max(candidates, neighbours)
    )
    vector_type = dict(queries.dtypes)["embedding"]
    payload_schema = f"query_ids array<bigint>, queries array<{vector_type}>, askers array<bigint>, cells array<bigint>"
    # Force a sort-merge join: Spark would estimate the routed size from the input queries and broadcast it.
    routed_queries = map_batches(
        queries, route, f"block bigint, {payload_schema}"
    ).hint("merge")
    rerank = partial(_rerank, width=index.layout.width, neighbours=neighbours)
    result_schema = "query_id bigint, vec_id bigint, score double, cell bigint"
    scored = map_batches(
        skew_join(routed_queries, index.blocks, ["block"]), rerank, result_schema
    )
    nearest = top_n_per_group(
        scored, ["query_id"], ["score DESC", "vec_id"], neighbours
    )
    return nearest.selectExpr("query_id", "place AS rank", "vec_id", "score", "cell")


def _route_queries(
    batches: Iterator[pa.RecordBatch], layout: CellLayout, candidates: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query batch and block, with the queries routed to that block and the cells each one probes."""
    cell_sizes = layout.cell_sizes.tolist()
    batch_size = min(
        _QUERIES_PER_BATCH, _VISITS_PER_BATCH // min(len(cell_sizes), candidates + 1)
    )
    for input_batch in batches:
        for start in range(0, input_batch.num_rows, batch_size):
            batch = input_batch.slice(start, batch_size)
            unit_queries = l2_normalize(
                _to_padded_matrix(batch["embedding"], layout.width)
            )[:, : layout.width]
            distances = layout.quantiser.half_distances(unit_queries)
            probe_lists = [
                np.fromiter(_probe_cells(left, right, cell_sizes, candidates), np.int64)
                for left, right in zip(*distances)
            ]
            for block, query_indices, cells in _group_probes_by_block(
                probe_lists, layout
            ):
                batch_indices, query_indices = np.unique(
                    query_indices, return_inverse=True
                )
                arrays = (
                    *batch.take(batch_indices).columns,
                    pa.array(query_indices),
                    pa.array(cells),
                )
                row = [
                    pa.array([block]),
                    *(
                        pa.ListArray.from_arrays([0, len(values)], values)
                        for values in arrays
                    ),
                ]
                yield pa.record_batch(
                    row, ["block", "query_ids", "queries", "askers", "cells"]
                )


def _probe_cells(
    left_dists: np.ndarray,
    right_dists: np.ndarray,
    cell_sizes: list[int],
    candidates: int,
) -> Iterator[int]:
    for cell in cells_by_distance(left_dists, right_dists):
        if cell_sizes[cell]:
            yield cell
            candidates -= cell_sizes[cell]
            if candidates < 0:
                return


def _group_probes_by_block(
    probe_lists: list[np.ndarray], layout: CellLayout
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each probed block with the query indices and cells of its probes, ordered by cell."""
    cells = np.concatenate(probe_lists)
    order = np.argsort(cells, kind="stable")
    query_indices = np.repeat(np.arange(len(probe_lists)), list(map(len, probe_lists)))[
        order
    ]
    cells = cells[order]
    first_blocks = layout.block_of(cells, 0)
    last_blocks = layout.block_of(cells, layout.cell_sizes[cells] - 1)
    _, unique_indices = np.unique(cells, return_index=True)
    for block in sorted(
        {
            block
            for i in unique_indices
            for block in range(first_blocks[i], last_blocks[i] + 1)
        }
    ):
        probe_slice = slice(
            np.searchsorted(last_blocks, block),
            np.searchsorted(first_blocks, block, "right"),
        )
        yield block, query_indices[probe_slice], cells[probe_slice]


def _rerank(
    batches: Iterator[pa.RecordBatch], width: int, neighbours: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            arrays = (
                batch[name][row].values
                for name in ("query_ids", "queries", "askers", "cells", "entries")
            )
            yield _rerank_block(*arrays, width, neighbours)


def _rerank_block(
    query_ids: pa.Array,
    queries: pa.Array,
    query_indices: pa.Array,
    cells: pa.Array,
    entries: pa.Array,
    width: int,
    top_k: int,
) -> pa.RecordBatch:
    """Return each query's `top_k` entries in one block, restricted to the cells it probes.

    Matrix multiplication rounds differently from row to row, so it is only used to build a shortlist. The
    shortlist is then rescored pair by pair so that equal vectors get equal scores.
    """
    query_ids = query_ids.to_numpy()
    query_indices = query_indices.to_numpy()
    cells = cells.to_numpy()
    entry_cells = entries.field("cell").to_numpy()
    entry_ids = entries.field("vec_id").to_numpy()
    query_vectors = _to_padded_matrix(queries, width)
    entry_vectors = _to_padded_matrix(
        entries.field("embedding"), query_vectors.shape[1]
    )
    unit_queries = l2_normalize(query_vectors)
    unit_entries = l2_normalize(entry_vectors)

    approx_scores = np.full((len(query_vectors), len(entry_vectors)), -np.inf)
    probed_cells, probe_starts = np.unique(cells, return_index=True)
    entry_starts = np.searchsorted(entry_cells, probed_cells)
    entry_ends = np.searchsorted(entry_cells, probed_cells, "right")
    for (probe_start, probe_end), start, end in zip(
        pairwise([*probe_starts, len(cells)]), entry_starts, entry_ends
    ):
        approx_scores[query_indices[probe_start:probe_end], start:end] = (
            unit_queries[query_indices[probe_start:probe_end]]
            @ unit_entries[start:end].T
        )
    approx_scores[query_ids[:, None] == entry_ids] = -np.inf
    kth = max(len(entry_vectors) - top_k, 0)
    query_rows, entry_rows = np.nonzero(
        approx_scores
        > np.partition(approx_scores, kth, axis=1)[:, kth, None] - _ROUNDING_TOLERANCE
    )

    chunks = (
        np.split(rows, range(len(entry_vectors), len(rows), len(entry_vectors)))
        for rows in (query_rows, entry_rows)
    )
    dot_products = np.concatenate(
        [
            (query_vectors[query_chunk] * entry_vectors[entry_chunk]).sum(axis=1)
            for query_chunk, entry_chunk in zip(*chunks)
        ]
    )
    scores = dot_products / (
        l2_norms(query_vectors)[query_rows] * l2_norms(entry_vectors)[entry_rows]
    )
    order = np.lexsort((entry_ids[entry_rows], -scores, query_rows))
    top_pairs = order[
        np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows) < top_k
    ]
    columns = (
        query_ids[query_rows[top_pairs]],
        entry_ids[entry_rows[top_pairs]],
        scores[top_pairs],
        entry_cells[entry_rows[top_pairs]],
    )
    return pa.record_batch(list(columns), ["query_id", "vec_id", "score", "cell"])
