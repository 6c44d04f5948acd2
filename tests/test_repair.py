"""Tests for column shift repair. All malformed rows are synthetic."""

import random
import re

import pytest

from starmart.operators.repair import (
    ShiftRule,
    find_shifted_rows,
    repair_by_surplus,
    repair_shift,
    repair_trace,
)
from starmart.schema import MATCH_COLUMNS, build_string_schema
from starmart.silver.matches import VENUE_SHIFT
from tests.rows import create_df, source, parse_staging_row, collect_sorted_tuples

WIN_SUFFIX_TEMPLATE = "A,B,B,bat,A,runs,{},150,20,N,NA,U1,U2"
NO_RESULT_SUFFIX = "A,B,B,bat,NA,no result,NA,150,20,N,NA,U1,U2"

# Each case: the CSV line from venue onward, then the expected shifts, venue, team1, result_margin and umpire1.
CASES = {
    "aligned": ("V," + WIN_SUFFIX_TEMPLATE.format(9), 0, "V", "A", "9", "U1"),
    "one comma": ("V,a," + WIN_SUFFIX_TEMPLATE.format(9), 1, "V,a", "A", "9", "U1"),
    "two commas": (
        "V,a,b," + WIN_SUFFIX_TEMPLATE.format(9),
        2,
        "V,a,b",
        "A",
        "9",
        "U1",
    ),
    "at the cap": (
        "V,a,b,c,d,e," + WIN_SUFFIX_TEMPLATE.format(9),
        5,
        "V,a,b,c,d,e",
        "A",
        "9",
        "U1",
    ),
    "past the cap": (
        "V,a,b,c,d,e,f," + WIN_SUFFIX_TEMPLATE.format(9),
        5,
        "V,a,b,c,d,e",
        "f",
        "runs",
        "NA",
    ),
    "no result": ("V,a," + NO_RESULT_SUFFIX, 1, "V,a", "A", "NA", "U1"),
    "missed": ("V,a,b," + NO_RESULT_SUFFIX, 0, "V", "a", "NA", "N"),
    "empty margin": ("V," + WIN_SUFFIX_TEMPLATE.format(""), 0, "V", "A", None, "U1"),
    "junk margin": (
        "V," + WIN_SUFFIX_TEMPLATE.format("abc"),
        1,
        "V,A",
        "B",
        "150",
        "U2",
    ),
    "empty fragment": (
        "V,,b," + WIN_SUFFIX_TEMPLATE.format(9),
        2,
        None,
        "A",
        "9",
        "U1",
    ),
    "fractional margin": (
        "V," + WIN_SUFFIX_TEMPLATE.format(7.5),
        0,
        "V",
        "A",
        "7.5",
        "U1",
    ),
}


@pytest.fixture
def raw(spark):
    rows = [
        parse_staging_row(f"{name},,,,,,{case[0]}", MATCH_COLUMNS)
        for name, case in CASES.items()
    ]
    return source(spark, "raw_matches", rows)


def test_repair_shift_returns_expected_values(raw):
    repaired = collect_sorted_tuples(
        repair_shift(raw, VENUE_SHIFT),
        "id",
        "shifts",
        "venue",
        "team1",
        "result_margin",
        "umpire1",
    )
    assert {name: actual for name, *actual in repaired} == {
        name: expected for name, (_, *expected) in CASES.items()
    }


def test_find_shifted_rows_returns_rows_with_nonzero_shifts(raw):
    assert {row.id for row in find_shifted_rows(raw, VENUE_SHIFT).collect()} == {
        name for name in CASES if CASES[name][1]
    }


def test_repair_by_surplus_aligns_rows_misclassified_by_probe(raw):
    assert set(
        collect_sorted_tuples(
            repair_by_surplus(raw, VENUE_SHIFT), "team1", "umpire1", "umpire2"
        )
    ) == {("A", "U1", "U2")}


def test_truncated_shifted_rows_are_repaired_by_probe_or_flagged(spark):
    lines = [
        "short,,,,,,V,a,A,B,B,bat,A,runs,9,150",
        "one field short,,,,,,V,a,b,A,B,B,bat,A,runs,9,150,20,N,NA,U1",
    ]
    raw_df = source(
        spark, "raw_matches", [parse_staging_row(line, MATCH_COLUMNS) for line in lines]
    )
    repaired = collect_sorted_tuples(
        repair_by_surplus(raw_df, VENUE_SHIFT),
        "id",
        "venue",
        "result_margin",
        "misaligned",
    )
    assert repaired == [
        ("one field short", "V,a", "runs", True),
        ("short", "V,a", "9", False),
    ]


def compute_expected_versions(row, probe_index, max_shifts):
    versions = [row]
    while (
        len(versions) <= max_shifts
        and row[probe_index] is not None
        and not re.fullmatch("NA|[0-9]+", row[probe_index])
    ):
        key, absorb_value, fragment, *middle, last = row
        head, _, rest = (None, "", "") if last is None else last.partition(",")
        row = (
            key,
            None if None in (absorb_value, fragment) else f"{absorb_value},{fragment}",
            *middle,
            head,
            rest,
        )
        versions.append(row)
    return versions


@pytest.mark.parametrize("probe, limit", [("c", 1), ("d", 4), ("e", 7)])
def test_repair_trace_matches_iterative_reference_implementation(spark, probe, limit):
    rng = random.Random(limit)
    columns = tuple("abcdef")
    last_column_values = [
        None,
        "",
        ",",
        "x",
        "x,1",
        "x,,y,NA,z",
        "x,x,x,x,x,x,x,x,x, y ",
    ]
    rows = [
        (
            str(n),
            *rng.choices([None, "x", "y", "z", "", "1", "NA"], k=4),
            rng.choice(last_column_values),
        )
        for n in range(400)
    ]
    trace_df = repair_trace(
        create_df(spark, build_string_schema(columns), rows),
        ShiftRule(columns, "b", probe, limit),
    )
    expected = {
        (*version, step, step == len(versions) - 1)
        for versions in (
            compute_expected_versions(row, columns.index(probe), limit) for row in rows
        )
        for step, version in enumerate(versions)
    }
    assert set(collect_sorted_tuples(trace_df.drop("misaligned"))) == expected


def test_shift_rule_rejects_probe_before_absorb_column():
    with pytest.raises(ValueError, match="probe"):
        ShiftRule(("a", "b", "c"), absorb="b", probe="a")
