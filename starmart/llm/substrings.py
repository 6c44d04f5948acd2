"""Seed-and-extend substring deduplication: find and remove long spans that occur in an earlier document.

A window is `min_words` consecutive words. Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects each
window's minimum-hash shingle as its anchor, so identical windows have the same anchor at the same offset.
Every occurrence of a shared anchor is joined to a single source (`leader`), its first occurrence in the earliest
document, and the match is extended word by word in both directions. The number of comparisons is therefore
linear, rather than quadratic, in the number of documents that contain a span.

A window that does not match its source may still occur in another earlier document. These few windows are
matched in a second pass on a digest of the whole window, which makes the result exact.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import pairwise, takewhile
from operator import eq

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmart.llm.documents import DOC_KEY_TYPE, select_keyed_texts
from starmart.llm.tasks import flat_map_rows, map_batches, releasing_shuffles
from starmart.operators.lookups import fits_broadcast
from starmart.operators.relational import with_columns, aggregate_by, skew_join
from starmart.storage.scratch import stage

_WINDOWS_PER_BATCH = 65_536
# Anchors use a polynomial hash of their word hashes. Collisions only add work, as extension compares the actual words.
_HASH_BASE = 0x9E3779B97F4A7C15


def find_duplicate_spans(
    documents: DataFrame, min_words: int = 50, anchor_words: int = 14
) -> DataFrame:
    """Find the maximal word spans covered by windows that also occur in a document with a smaller id.

    Returns `doc_key, doc_id, start, end, source_id`, where `[start, end)` are zero-based word positions and
    `source_id` is the earliest document that shares any window of the span. Duplicates within a document, or
    between rows with the same id, are ignored. Rows with a null id are excluded from matching. `anchor_words`
    only affects performance.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("an anchor must have from 1 to min_words words")
    texts = (
        select_keyed_texts(documents)
        .filter("doc_id IS NOT NULL")
        .selectExpr("doc_key", "binary(text) AS text")
    )
    with releasing_shuffles(documents.sparkSession):
        seeds = stage(_find_shared_seeds(texts, min_words, anchor_words))
        contexts = stage(_extract_seed_contexts(texts, seeds))
        extended = stage(_extend_seeds_against_sources(contexts, min_words))
        matched = extended.filter("digest IS NULL").select(
            "doc_key", "start", "end", "source_id"
        )
        return stage(
            _merge_overlapping_spans(
                matched.unionByName(
                    _match_digests(extended.filter("digest IS NOT NULL"))
                )
            )
        )


def remove_duplicate_spans(
    documents: DataFrame, duplicate_spans: DataFrame
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans`, returning `doc_id, text, n_words, n_removed` for every row.

    Each word is removed with its trailing whitespace; all other text is unchanged. Null texts become empty strings.
    The texts are shuffled only if the measured size of the spans is too large for a broadcast join.
    """
    spans = aggregate_by(
        duplicate_spans,
        ["doc_key"],
        spans="sort_array(collect_list(array(start, end)))",
    )
    span_lookup = F.broadcast(spans) if fits_broadcast(duplicate_spans) else spans
    joined = skew_join(select_keyed_texts(documents), span_lookup, ["doc_key"], "left")
    schema = "doc_id bigint, text binary, n_words bigint, n_removed bigint"
    cleaned = flat_map_rows(
        joined.selectExpr("doc_id", "binary(text)", "spans"), _remove_spans, schema
    )
    return with_columns(cleaned, text="string(text)")


def winnow(words: list[bytes], min_words: int, anchor_words: int) -> np.ndarray:
    """Return one row per selected anchor: its hash, its position, and the start and end of the windows it anchors."""
    if len(words) < min_words:
        return np.empty((0, 4), np.int64)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.convolve(
        word_hashes, np.full(anchor_words, _HASH_BASE, np.uint64).cumprod(), "valid"
    ).view(np.int64)
    windows = sliding_window_view(hashes, min_words - anchor_words + 1)
    batches = (
        windows[start : start + _WINDOWS_PER_BATCH]
        for start in range(0, len(windows), _WINDOWS_PER_BATCH)
    )
    min_positions = np.concatenate(
        [batch.argmin(axis=1) for batch in batches]
    ) + np.arange(len(windows))
    positions, starts, counts = np.unique(
        min_positions, return_index=True, return_counts=True
    )
    return np.stack(
        [hashes[positions], positions, starts, starts + counts - 1 + min_words], axis=1
    )


def _find_shared_seeds(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Collect each document's seeds whose anchor also occurs under another id, without shuffling any text."""

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = [
                winnow(text.split(), min_words, anchor_words)
                for text in batch["text"].to_pylist()
            ]
            keys = batch["doc_key"].take(
                np.repeat(np.arange(len(anchors)), list(map(len, anchors)))
            )
            yield pa.record_batch(
                [keys, *np.concatenate(anchors).T],
                ["doc_key", "anchor", "place", "start", "end"],
            )

    schema = (
        f"doc_key {DOC_KEY_TYPE}, anchor bigint, place bigint, start bigint, end bigint"
    )
    seeds = stage(map_batches(texts, generate_seeds, schema))
    id_ranges = aggregate_by(
        seeds, ["anchor"], first_id="min(doc_key.doc_id)", last_id="max(doc_key.doc_id)"
    )
    shared_seeds = skew_join(
        seeds, id_ranges.filter("first_id < last_id").drop("last_id"), ["anchor"]
    )
    seed_expr = "array(anchor, place, start, end, bigint(doc_key.doc_id = first_id))"
    return aggregate_by(shared_seeds, ["doc_key"], seeds=f"collect_set({seed_expr})")


def _extract_seed_contexts(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extract the words in the windows around each seed, and the anchor's `offset` within them."""

    def extract_contexts(
        doc_key: dict, text: bytes, doc_seeds: list[list[int]]
    ) -> Iterator[tuple]:
        words = text.split()
        for anchor, position, start, end, is_earliest in doc_seeds:
            yield anchor, bool(
                is_earliest
            ), doc_key, start, position - start, b" ".join(words[start:end])

    schema = f"anchor bigint, earliest boolean, doc_key {DOC_KEY_TYPE}, start bigint, offset int, context binary"
    return flat_map_rows(skew_join(texts, seeds, ["doc_key"]), extract_contexts, schema)


def _extend_seeds_against_sources(contexts: DataFrame, min_words: int) -> DataFrame:
    first_occurrence_expr = "min(struct(doc_key, start, offset, context))"
    sources = aggregate_by(
        contexts.filter("earliest"), ["anchor"], leader=first_occurrence_expr
    )
    pairs = skew_join(contexts, sources, ["anchor"]).filter(
        "doc_key <> leader.doc_key OR start <> leader.start"
    )
    source_columns = (
        "leader.doc_key.doc_id",
        "leader.offset AS their_offset",
        "leader.context AS their_context",
    )
    context_pairs = pairs.selectExpr(
        "doc_key", "start", "offset", "context", *source_columns
    )
    schema = f"doc_key {DOC_KEY_TYPE}, start bigint, end bigint, source_id bigint, digest binary"
    return flat_map_rows(
        context_pairs, partial(_extend_seed, min_words=min_words), schema
    )


def _extend_seed(
    key: dict,
    start: int,
    offset: int,
    context: bytes,
    source_id: int,
    their_offset: int,
    theirs: bytes,
    min_words: int,
) -> Iterator[tuple]:
    """Yield the match with an earlier source if it is long enough, and a digest of each window it does not cover."""
    words = context.split()
    match_start, match_end = 0, len(words)
    if (offset, context) != (their_offset, theirs):
        source_words = theirs.split()
        match_start = offset - _common_prefix_length(
            reversed(words[:offset]), reversed(source_words[:their_offset])
        )
        match_end = offset + _common_prefix_length(
            words[offset:], source_words[their_offset:]
        )
    if match_end - match_start >= min_words and source_id < key["doc_id"]:
        yield key, start + match_start, start + match_end, source_id, None
    for window_start in range(len(words) - min_words + 1):
        if window_start < match_start or window_start + min_words > match_end:
            digest = blake2b(
                b" ".join(words[window_start : window_start + min_words]),
                digest_size=16,
            ).digest()
            yield key, start + window_start, start + window_start + min_words, None, digest


def _common_prefix_length(ours: Iterable[bytes], theirs: Iterable[bytes]) -> int:
    return sum(takewhile(bool, map(eq, ours, theirs)))


def _match_digests(windows: DataFrame) -> DataFrame:
    id_ranges = aggregate_by(
        windows,
        ["digest"],
        source_id="min(doc_key.doc_id)",
        last_id="max(doc_key.doc_id)",
    )
    shared_windows = skew_join(
        windows.drop("source_id"), id_ranges.filter("source_id < last_id"), ["digest"]
    )
    return shared_windows.filter("source_id < doc_key.doc_id").select(
        "doc_key", "start", "end", "source_id"
    )


def _merge_overlapping_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    deduplicated = aggregate_by(
        matches, ["doc_key", "start"], end="max(end)", source_id="min(source_id)"
    )
    window_prefix = (
        "PARTITION BY doc_key ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    flagged = with_columns(
        deduplicated,
        opens=f"coalesce(start > max(end) OVER ({window_prefix} 1 PRECEDING), true)",
    )
    numbered = with_columns(
        flagged, stretch=f"count_if(opens) OVER ({window_prefix} CURRENT ROW)"
    )
    aggregations = {
        "start": "min(start)",
        "end": "max(end)",
        "source_id": "min(source_id)",
    }
    merged = aggregate_by(numbered, ["doc_key", "stretch"], **aggregations)
    return merged.selectExpr("doc_key", "doc_key.doc_id", "start", "end", "source_id")


def _remove_spans(
    doc_id: int | None, text: bytes, spans: list[list[int]] | None
) -> Iterator[tuple]:
    if not spans:
        yield doc_id, text, len(text.split()), 0
        return
    words = re.findall(rb"\S+\s*", text)
    gaps = pairwise([(0, 0), *spans, (len(words), len(words))])
    retained_segments = (
        b"".join(words[gap_start:gap_end]) for (_, gap_start), (gap_end, _) in gaps
    )
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    yield doc_id, leading_whitespace + b"".join(retained_segments), len(words), sum(
        end - start for start, end in spans
    )
