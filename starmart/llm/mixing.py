"""Mix sources to target weights using a low-discrepancy schedule, in Spark SQL only.

Each source's documents are shuffled into a word stream, repeated as needed to reach the source's target,
and split into fixed-size blocks. Schedule slot `i` maps point `i` of the van der Corput sequence to the
source whose cumulative weight interval contains it, and is assigned that source's next block. Any range of
the schedule therefore matches the target proportions to within a few blocks, and the full schedule matches
them to the word.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.documents import WHITE_SPACE, select_keyed_rows, select_keyed_texts
from starmart.llm.offsets import with_offsets
from starmart.operators.constraints import collect_metrics
from starmart.operators.relational import with_columns, aggregate_by, skew_join
from starmart.storage.scratch import stage

# Weights by source name (unlisted sources get 0), or a sequence cycled over the sorted sources, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_POINTS_PER_BUCKET = 64
_BUCKETS_PER_RUN = 16_384


@dataclass(frozen=True)
class MixPlan:
    """The words sampled for a mix and their order.

    `documents` has one row per input row: `doc_key, doc_id, source, size, source_size, target, taken`.
    `schedule` has `slot, source, doc_key, doc_id, epoch, first_word, words, offset`; sorting it by `slot` and
    `offset` gives the mixed stream. Slots are increasing but may have gaps.
    """

    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate `volume` times the total word count across `source` values, capping each at `max_epochs` epochs.

    A capped source's shortfall is redistributed to the others by weight. Null is treated as its own source,
    texts without words are never sampled, and duplicate rows count as separate documents. The result is
    deterministic.
    """
    source_expr = (
        "named_struct('missing', source IS NULL, 'name', string(source)) AS source"
    )
    doc_sizes = stage(
        select_keyed_texts(documents, source_expr).select(
            "doc_key", "source", _word_count().alias("size")
        )
    )
    sources = _plan_sources(doc_sizes, weights, volume, max_epochs, block_words)

    shuffled = with_offsets(
        doc_sizes,
        ["source", f"xxhash64(doc_key, {seed})", "doc_key"],
        row="1",
        position="size",
    )
    streams = stage(
        with_columns(
            skew_join(shuffled, sources, ["source"]), position="position - words_before"
        )
    )
    schedule = skew_join(
        _split_into_blocks(streams, block_words),
        _assign_block_slots(sources),
        ["block"],
    )

    totals = streams.join(
        aggregate_by(schedule, ["row"], taken="sum(words)"), "row", "left"
    )
    id_columns = ("doc_key", "doc_key.doc_id", "source.name AS source")
    return MixPlan(
        totals.selectExpr(
            *id_columns, "size", "source_size", "target", "coalesce(taken, 0) AS taken"
        ),
        schedule.selectExpr(
            "slot", *id_columns, "epoch", "first_word", "words", "offset"
        ),
    )


def resample_documents(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each input row, unchanged, as many times as the plan samples it.

    A source's target can end partway through a document. That partial copy counts if it covers at least half.
    """
    non_empty_docs = plan.documents.filter("size > 0")
    copy_counts = aggregate_by(
        non_empty_docs, ["doc_key"], copies="int(round(sum(taken) / sum(size)))"
    ).filter("copies > 0")
    sampled = skew_join(select_keyed_rows(documents), copy_counts, ["doc_key"])
    return sampled.selectExpr("document", "explode(sequence(1, copies))").select(
        "document.*"
    )


def _word_count() -> Column:
    return F.regexp_count("text", F.lit(f"[^{WHITE_SPACE}]+")).cast("bigint")


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Weights,
    volume: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Compute each source's `target`, integer word `quota`, number of `blocks` and `first_block` offset."""
    totals = stage(aggregate_by(doc_sizes, ["source"], source_size="sum(size)"))
    ranked = with_offsets(totals, ["source"], rank="1", words_before="source_size")
    weighted = stage(
        ranked.withColumns(
            {
                "weight": _source_weight(weights),
                "cap": F.col("source_size") * float(max_epochs),
            }
        )
    )
    targets = weighted.withColumn(
        "target",
        F.least("cap", F.col("weight") * _solve_words_per_weight(weighted, volume)),
    )
    quotas = with_columns(targets, quota="bigint(least(round(target), floor(cap)))")
    block_counts = with_columns(
        quotas, blocks=f"(quota + {block_words - 1}) DIV {block_words}"
    )
    return stage(
        with_offsets(
            block_counts.drop("weight", "cap"), ["rank"], first_block="blocks"
        ).drop("rank")
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given and must not be negative")
    if not isinstance(weights, Mapping):
        return F.get(
            F.lit([float(value) for value in values]),
            (F.col("rank") % len(values)).cast("int"),
        )
    cases = (
        (F.col("source.name").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return reduce(lambda acc, branch: F.when(*branch).otherwise(acc), cases, F.lit(0.0))


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Solve for words per unit weight, increasing it until uncapped sources cover the capped sources' shortfall."""
    words_per_weight = 0.0
    while True:
        is_capped = f"(weight > 0 AND cap <= weight * {words_per_weight!r}D)"
        remaining_words = (
            f"{float(volume)!r}D * sum(source_size) - sum(if({is_capped}, cap, 0))"
        )
        next_estimate = collect_metrics(
            sources,
            {
                "level": f"try_divide({remaining_words}, sum(if({is_capped}, 0, weight)))"
            },
        )["level"]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _assign_block_slots(sources: DataFrame) -> DataFrame:
    """Assign a `slot` to every `block`. A source's blocks are consecutive and fill its slots in order.

    In units of blocks, the first 2^n van der Corput points are the slot numbers with their n bits reversed.
    They cover every block position once, so each source gets exactly as many slots as it has blocks. Points
    beyond the last source leave their slot empty.
    """
    num_bits = max(
        (
            collect_metrics(sources, {"blocks": "coalesce(sum(blocks), 0)"})["blocks"]
            - 1
        ).bit_length(),
        1,
    )
    bit_reversal = " | ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {num_bits - 1 - bit})"
        for bit in range(num_bits)
    )
    points = sources.sparkSession.range(1 << num_bits).selectExpr(
        "id AS slot", f"{bit_reversal} AS point"
    )
    # Force a sort-merge join: Spark would estimate the exploded size from the few source rows and broadcast it.
    source_buckets = _explode_buckets(
        sources.filter("blocks > 0").select("first_block", "blocks")
    ).hint("merge")
    candidates = with_columns(points, bucket=f"point DIV {_POINTS_PER_BUCKET}").join(
        source_buckets, "bucket"
    )
    source_slots = stage(
        candidates.filter("point - first_block BETWEEN 0 AND blocks - 1").select(
            "first_block", "slot"
        )
    )
    return with_offsets(source_slots, ["first_block", "slot"], block="1").select(
        "block", "slot"
    )


def _explode_buckets(block_ranges: DataFrame) -> DataFrame:
    """Explode each block range to one row per overlapping `bucket`, in two steps so a huge source does not cause skew."""
    first_bucket = f"first_block DIV {_POINTS_PER_BUCKET}"
    last_bucket = f"(first_block + blocks - 1) DIV {_POINTS_PER_BUCKET}"
    runs = with_columns(
        block_ranges,
        run=f"explode(sequence({first_bucket}, {last_bucket}, {_BUCKETS_PER_RUN}))",
    ).repartition("run")
    return with_columns(
        runs,
        bucket=f"explode(sequence(run, least(run + {_BUCKETS_PER_RUN - 1}, {last_bucket})))",
    )


def _split_into_blocks(streams: DataFrame, block_words: int) -> DataFrame:
    """Split each source's stream at block boundaries, returning one row per document, epoch and block."""
    within_quota = streams.filter("size > 0 AND position < quota")
    doc_epochs = with_columns(
        within_quota,
        epoch="explode(sequence(0, (quota - position - 1) DIV source_size))",
    )
    span_start = "epoch * source_size + position"
    spans = with_columns(
        doc_epochs, begin=span_start, end=f"least({span_start} + size, quota)"
    )
    segments = with_columns(
        spans,
        nth=f"explode(sequence(begin DIV {block_words}, (end - 1) DIV {block_words}))",
    )
    segment_start = f"greatest(begin, nth * {block_words})"
    return segments.selectExpr(
        "row",
        "doc_key",
        "source",
        "epoch",
        "first_block + nth AS block",
        f"{segment_start} - begin AS first_word",
        f"least(end, (nth + 1) * {block_words}) - {segment_start} AS words",
        f"{segment_start} - nth * {block_words} AS offset",
    )
