from dataclasses import replace

import pytest
from starmart.silver.facts import (
    read_delivery_fact_with_names,
    read_match_fact_with_names,
)
from tests.rows import match, create_matches_df, source, collect_sorted_tuples


def test_match_deduplication_prefers_most_shifts_then_smallest_values(spark):
    rows = [
        match(id=7, city="Aligned"),
        match(id="07", city="Shifted", result_margin="runs"),
    ]
    rows += [match(id=8, city="B"), match(id=8, city=None), match(id=8, city="A")]
    assert collect_sorted_tuples(create_matches_df(spark, rows), "id", "city") == [
        (7, "Shifted"),
        (8, None),
    ]
