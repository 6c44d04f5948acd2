"""All addresses, numbers and account names in these tests are synthetic."""

import random
import re
from hashlib import sha256

from starmart.llm import queries
from starmart.llm.personal_data import find_personal_data, redact, spans_by_document
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    in_order,
    generate_text,
    read_rows,
)
from tests.rows import create_df, collect_sorted_tuples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_rule_based_spans(text):
    for kind, (pattern, is_valid) in REFERENCE_RULES.items():
        yield from (
            (kind, *match.span())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )


def detect_with_model(spark, texts, **options):
    spans_df = find_personal_data(
        create_documents_df(spark, list(enumerate(texts))), **options
    ).filter("kind = 'identifier'")
    return sorted(
        texts[doc_id][start:end]
        for doc_id, start, end in collect_sorted_tuples(
            spans_df, "doc_id", "start", "end"
        )
    )


def test_rule_based_spans_match_reference_regexes(tight_spark):
    rng = random.Random(0)
    fragments = [
        *"..@@+- (\né😀_a",
        "0",
        "12",
        "255",
        "256",
        "0000000000007",
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
    ]
    rows = [
        (
            n,
            "".join(
                rng.choices([*fragments, "+1 (555) 010-9999"], k=rng.randrange(30))
            ),
        )
        for n in range(600)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "a@b.c"),
        (700, "a@b.c_d@e.f"),
        (700, "a@b.c_d@e.f"),
        (700, "9.9.9.9"),
    ]
    documents_df = create_documents_df(tight_spark, rows)
    document_spans = spans_by_document(
        documents_df, find_personal_data(documents_df)
    ).collect()
    actual = [
        (
            n,
            [
                (kind, start, end)
                for _, start, end, kind in spans
                if kind in REFERENCE_RULES
            ],
        )
        for n, spans in document_spans
    ]
    assert in_order(actual) == in_order(
        (doc_id, list(find_rule_based_spans(text))) for doc_id, text in rows
    )


def test_long_runs_and_many_matches_take_linear_time(spark):
    texts = [
        "7" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + " @",
        "x@" + "y." * 100_000,
        "😀 10.0.0.1 " * 20_000,
    ]
    spans_df = find_personal_data(create_documents_df(spark, list(enumerate(texts))))
    assert collect_sorted_tuples(
        spans_df.groupBy("doc_id", "kind").agg({"end": "max"})
    ) == [(3, "email", 200_001), (4, "ip", 219_999)]


def test_bootstraps_identifiers_from_seed_contexts_over_two_hops(spark):
    texts = [f"Please ring: +1 555 010 {n:04d} today" for n in range(30)]
    local_numbers = [f"(020) 7946 {n:04d}" for n in range(8)]
    texts += [f"please RING: {number} today" for number in local_numbers]
    texts += [f"😀 fax {number}" for number in [*local_numbers, "FX-88-1234"]]
    texts += [f"between 19{n}0-19{n}9 it rained" for n in range(9)] + [
        generate_text("clean", 200)
    ]
    assert detect_with_model(spark, texts, passes=1, min_confidence=0.5) == sorted(
        local_numbers * 2
    )
    assert detect_with_model(spark, texts, min_confidence=0.5) == sorted(
        [*local_numbers * 2, "FX-88-1234"]
    )


def test_weak_patterns_and_invalid_checksums_yield_no_identifiers(spark):
    texts = [f"see host 10.0.0.{n}" for n in range(3)] + [
        f"see host build-{n}0000" for n in range(9)
    ]
    texts += ["rare mail a@b.org"] * 50 + ["rare mail AB-123456"]
    texts += [f"pay with payer{n}@bank.org" for n in range(20)] + [
        "pay with 4111 1111 1111 1112",
        "pay with 1.2.3.999",
    ]
    assert detect_with_model(spark, texts) == []


def test_known_values_seed_identifiers_not_covered_by_rules(spark):
    texts = [f"Patient no. MRN-{n:06d}, admitted" for n in range(6)]
    known_values_df = create_df(
        spark, "value string", [(f"MRN-{n:06d}",) for n in range(5)] + [(None,)]
    )
    assert detect_with_model(spark, texts, known_values=known_values_df) == [
        f"MRN-{n:06d}" for n in range(6)
    ]


def test_redaction_masks_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        "😀 write to a@b.org or ping 10.0.0.1.": "😀 write to <email> or ping <ip>.",
        "root@10.0.0.1.example +1 555 010 9999": "<email><ip> <phone>",
        "nothing personal": "nothing personal",
        None: None,
    }
    documents_df = create_documents_df(spark, list(enumerate(expected_by_text)) * 2)
    expected_df = create_documents_df(
        spark, list(enumerate(expected_by_text.values())) * 2
    )
    redacted_df = redact(documents_df, find_personal_data(documents_df))
    assert redacted_df.columns == expected_df.columns and collect_sorted_tuples(
        redacted_df
    ) == collect_sorted_tuples(expected_df)


def test_empty_input_returns_no_identifiers(spark):
    assert detect_with_model(spark, []) == []


def test_query_reports_only_rule_based_spans_on_sample(spark, sample_dir):
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        spans = list(find_rule_based_spans(text))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_tuples(
        queries.personal_data_spans(spark, sample_dir)
    ) == sorted(expected)
