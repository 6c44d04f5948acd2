"""Detect personal data (PII) using fixed rules and context patterns learnt from the corpus, in Spark SQL only.

Rule matches are the seeds. The words around a mention form lexical patterns, and patterns and
identifier-like values form a bipartite graph. A pattern is trusted when enough of the distinct values it
matches are known; its other values then become known and add support to further patterns (following
Agichtein and Gravano, 2000). A value that fails only a rule's checksum or range check is negative evidence
for its patterns and is never reported.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.documents import select_keyed_rows, select_keyed_texts
from starmart.operators.relational import with_columns, aggregate_by, skew_join
from starmart.storage.scratch import stage


class PiiRule(NamedTuple):
    """A regex and two SQL predicates on the matched `value`: a format check, followed by a validity check."""

    pattern: str
    form: str = "true"
    valid: str = "true"


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
# A digit's contribution to the Luhn sum at every second position from the right.
_LUHN_DOUBLED_DIGITS = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"
_LUHN_TERM = f"if(place % 2 = 0, int(digit), {_LUHN_DOUBLED_DIGITS}[int(digit)])"
_LUHN_TERMS = (
    f"transform(split(reverse({_DIGITS}), ''), (digit, place) -> {_LUHN_TERM})"
)

# The possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic time and
# stack overflows on long character runs.
RULES = {
    "email": PiiRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": PiiRule(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        valid="forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": PiiRule(
        r"[0-9](?:[\x20-]?[0-9])++",
        form=f"length({_DIGITS}) BETWEEN 13 AND 19",
        valid=f"aggregate({_LUHN_TERMS}, 0, (total, term) -> total + term) % 10 = 0",
    ),
    "phone": PiiRule(
        r"\+[0-9][\x20().0-9-]+[0-9]", form=f"length({_DIGITS}) BETWEEN 9 AND 15"
    ),
}

LEARNT_KIND = "identifier"
KINDS = (*RULES, LEARNT_KIND)

# Candidate values for learnt patterns: alphanumerics with inner punctuation, or space-separated digit groups.
_CANDIDATE_RULE = PiiRule(
    r"(?<![A-Za-z0-9._%+@/(-])(?=[A-Za-z._%+/(-]*+[0-9@])[+(]?[A-Za-z0-9@]++"
    r"(?:(?:[._%+/-]|(?<=[0-9])\)?\x20\(?(?=[0-9]))[A-Za-z0-9@]++)*+",
    form=f"length(value) BETWEEN 6 AND 254 AND (length({_DIGITS}) >= 4 OR contains(value, '@'))",
    valid="NULL",
)
_CONTEXT_CHARACTERS = 48
# A pattern is the word before a mention, the two words before it, or the words on both sides.
_CONTEXT_PATTERNS = (
    r"nullif(regexp_extract(before, r'\S+\s*\z', 0), '') || '{}'",
    r"nullif(regexp_extract(before, r'\S+\s+\S+\s*\z', 0), '') || '{}'",
    r"nullif(regexp_extract(before, r'\S+\s*\z', 0), '') || '{}' || nullif(regexp_extract(after, r'^\s*\S+', 0), '')",
)
# A value scores slightly lower than its pattern, so confidence decays with distance from the seeds.
_CONFIDENCE_DECAY = 0.95


def find_personal_data(
    documents: DataFrame,
    known_values: DataFrame | None = None,
    passes: int = 3,
    min_confidence: float = 0.6,
    min_support: int = 3,
) -> DataFrame:
    """Return one row per PII span: `doc_key, doc_id, kind, start, end, confidence`.

    Offsets are in code points and `end` is exclusive. Each rule in `RULES` finds its leftmost non-overlapping
    matches and drops those that fail its checks; the remaining spans have confidence 1. Learnt spans have the
    kind `identifier` and never overlap rule spans. Additional seeds can be passed in the `value` column of
    `known_values`. A pattern is trusted once it reaches `min_confidence` and matches at least `min_support`
    known values. `passes` limits how many pattern hops confidence can propagate from a seed.
    Null texts have no spans, and spans from duplicate rows are deduplicated.
    """
    mentions = stage(_extract_mentions(documents))
    seeds = mentions.filter("valid IS NOT NULL").selectExpr(
        "value", "double(int(valid)) AS confidence"
    )
    if known_values is not None:
        seeds = seeds.unionByName(
            known_values.selectExpr("string(value) AS value", "1D AS confidence")
        )
    seeds = aggregate_by(seeds, ["value"], confidence="max(confidence)")
    value_patterns = mentions.selectExpr(
        "value", f"explode_outer(array({', '.join(_CONTEXT_PATTERNS)})) AS pattern"
    )
    edges = stage(
        skew_join(
            value_patterns.filter("pattern IS NOT NULL").distinct(),
            seeds,
            ["value"],
            "left",
        )
    )

    pii_values = seeds.unionByName(
        _propagate_confidence(edges, passes, min_confidence, min_support)
    ).filter("confidence > 0")
    learnt_spans = skew_join(mentions.filter("valid IS NULL"), pii_values, ["value"])
    spans = with_columns(mentions.filter("valid"), confidence="1D").unionByName(
        learnt_spans
    )
    return spans.selectExpr(
        "doc_key", "doc_key.doc_id", "kind", "start", "end", "confidence"
    )


def spans_by_document(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return `doc_id` and a `spans` array for every input row, sorted in `KINDS` order and then by start."""
    rank_expr = f"array_position(array{KINDS}, kind) AS rank"
    doc_spans = aggregate_by(
        spans,
        ["doc_key"],
        spans=f"sort_array(collect_list(struct({rank_expr}, start, end, kind)))",
    )
    doc_keys = select_keyed_texts(documents).select("doc_key", "doc_id")
    return skew_join(doc_keys, doc_spans, ["doc_key"], "left").selectExpr(
        "doc_id", "coalesce(spans, array()) AS spans"
    )


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in `text` with a placeholder such as `<email>`, preserving all rows and columns.

    Overlapping spans are fully redacted, and each gets its own placeholder.
    """
    preceding_window = "PARTITION BY doc_key ORDER BY start, end, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_previous_end = with_columns(
        spans, resume=f"coalesce(max(end) OVER ({preceding_window}), 0)"
    )
    spans_expr = "sort_array(collect_list(struct(start, end, kind, resume)))"
    redactions = aggregate_by(
        with_previous_end, ["doc_key"], cuts=spans_expr, tail="max(end)"
    )
    segment_expr = "substr(document.text, cut.resume + 1, greatest(cut.start - cut.resume, 0)) || '<' || cut.kind || '>'"
    redacted_text = f"array_join(transform(cuts, cut -> {segment_expr}), '') || substr(document.text, tail + 1)"
    joined = skew_join(select_keyed_rows(documents), redactions, ["doc_key"], "left")
    redacted_doc = F.col("document").withField(
        "text", F.expr(f"coalesce({redacted_text}, document.text)")
    )
    return joined.select(redacted_doc.alias("document")).select("document.*")


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract well-formed matches with their offsets and contexts. `valid` is null for `_CANDIDATE_RULE` matches."""
    rules = {**RULES, LEARNT_KIND: _CANDIDATE_RULE}
    texts = select_keyed_texts(documents).filter("text RLIKE '[0-9@]'")
    explode_expr = f"posexplode_outer(concat({', '.join(_gaps_and_matches(kind, rule) for kind, rule in rules.items())}))"
    segments = (
        texts.selectExpr("doc_key", f"{explode_expr} AS (place, part)")
        .select("doc_key", "place", "part.*")
        .distinct()
    )

    match_window = "PARTITION BY doc_key, kind ORDER BY place"
    end_expr = (
        f"sum(gap + length(value)) OVER ({match_window} ROWS UNBOUNDED PRECEDING)"
    )
    with_positions = with_columns(
        segments.repartition("doc_key"),
        end=end_expr,
        after=f"lead(opening) OVER ({match_window})",
    )
    format_cases = " ".join(
        f"WHEN '{kind}' THEN {rule.form}" for kind, rule in rules.items()
    )
    validity_cases = " ".join(
        f"WHEN '{kind}' THEN {rule.valid}" for kind, rule in rules.items()
    )
    well_formed = with_positions.filter(
        f"value IS NOT NULL AND CASE kind {format_cases} END"
    )
    with_validity = with_columns(
        well_formed,
        start="end - length(value)",
        valid=f"CASE kind {validity_cases} END",
    )

    previous_rule_end = (
        "max(if(valid IS NULL, NULL, end)) OVER (PARTITION BY doc_key ORDER BY start)"
    )
    next_rule_start = "min(if(valid IS NULL, NULL, start)) OVER (PARTITION BY doc_key ORDER BY start DESC)"
    flagged = with_columns(
        with_validity,
        overlaps_rule=f"coalesce({previous_rule_end} > start OR {next_rule_start} < end, false)",
    )
    mentions = flagged.filter("valid IS NOT NULL OR NOT overlaps_rule")
    return mentions.select(
        "doc_key", "kind", "start", "end", "value", "valid", "before", "after"
    )


def _gaps_and_matches(kind: str, rule: PiiRule) -> str:
    """Build a SQL array of each match with the length, prefix and suffix of the preceding gap, plus the final gap.

    Offsets are computed by summing these lengths, so a text with many matches is still scanned only a few times.
    """
    pattern = f"r'{rule.pattern}'"
    gap_prefix, gap_suffix = (
        f"lower({side}(gap, {_CONTEXT_CHARACTERS}))" for side in ("left", "right")
    )
    segment_expr = f"struct('{kind}' AS kind, value AS value, length(gap) AS gap, {gap_prefix} AS opening, {gap_suffix} AS before)"
    zip_expr = f"zip_with(split(text, {pattern}), regexp_extract_all(text, {pattern}, 0), (gap, value) -> {segment_expr})"
    return f"if(text RLIKE {pattern}, {zip_expr}, array())"


def _propagate_confidence(
    edges: DataFrame, passes: int, min_confidence: float, min_support: int
) -> DataFrame:
    """Compute the `confidence` of each non-seed `value` matched by a trusted pattern.

    A pattern's confidence is the mean confidence of its values, smoothed by adding one zero-confidence value.
    """
    unlabelled_edges = edges.filter("confidence IS NULL").drop("confidence")
    aggregations = {
        "framed": "count(*)",
        "support": "count_if(confidence > 0)",
        "belief": "sum(confidence)",
    }
    pattern_stats = aggregate_by(
        edges, ["pattern"], **aggregations, settled="count(confidence)"
    )
    seed_evidence = stage(pattern_stats.filter("settled < framed").drop("settled"))
    learnt_values = edges.select("value", "confidence").limit(0)
    count = 0
    for _ in range(passes):
        learnt_edges = skew_join(unlabelled_edges, learnt_values, ["value"])
        evidence = seed_evidence.unionByName(
            learnt_edges.selectExpr(
                "pattern", "0 framed", "1 support", "confidence belief"
            )
        )
        pattern_scores = aggregate_by(
            evidence,
            ["pattern"],
            support="sum(support)",
            trust="sum(belief) / (sum(framed) + 1)",
        )
        trusted_patterns = pattern_scores.filter(
            f"support >= {min_support} AND trust >= {min_confidence}"
        )
        matched_edges = skew_join(unlabelled_edges, trusted_patterns, ["pattern"])
        learnt_values = stage(
            aggregate_by(
                matched_edges,
                ["value"],
                confidence=f"round({_CONFIDENCE_DECAY} * max(trust), 9)",
            )
        )
        previous_count = count
        count = learnt_values.count()
        if count == previous_count:
            break
    return learnt_values
