import random

import pytest

from starmart import tables
from starmart.operators.lookups import Lookup
from starmart.operators.ranges import split_into_ranges
from starmart.session import MAX_GROUP_ROWS
from starmart.silver.facts import read_delivery_fact_with_names
from starmart.storage.scratch import stage
from tests.rows import create_df, source, collect_sorted_tuples


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.mark.parametrize("small, partitions", [(True, 1), (False, 5)])
def test_ranges_assign_ids_in_sort_order_and_look_up_keys(spark, small, partitions):
    session = spark.newSession()
    rng = random.Random(partitions)
    keys = {"a": 1, "é": 2, "": 3}
    session.conf.set(MAX_GROUP_ROWS.name, "150")
    groups = [None, -(2**63), 2**63 - 1, *range(-100, 100)] * 8
    rows = [
        (group, *rng.choices(["a", "a", "é", "", "A", None], k=2)) for group in groups
    ]
    ranges = split_into_ranges(
        stage(
            create_df(session, "g bigint, x string, y string", rows).repartition(
                partitions
            )
        ),
        "g",
    )
    assert len(ranges.sizes) == 11 and sum(ranges.sizes) == len(rows)

    lookup = Lookup(
        create_df(session, "name string, key int", list(keys.items())),
        "name",
        "key",
        small,
    )
    keyed_df = ranges.look_up(
        ranges.numbered("id", ["x", "y"], start=5), lookup, {"x_id": "x", "y_id": "y"}
    )
    numbered_rows = enumerate(sorted(rows, key=nulls_first), 5)
    expected = [
        (n, g, x, y, keys.get(x), keys.get(y)) for n, (g, x, y) in numbered_rows
    ]
    assert (
        collect_sorted_tuples(keyed_df, "id", "g", "x", "y", "x_id", "y_id") == expected
    )


@pytest.mark.parametrize("frequent", ["NULL", "0", "50", "1000"])
def test_split_into_ranges_returns_none_for_skewed_key(tight_spark, frequent):
    assert (
        split_into_ranges(
            stage(
                tight_spark.range(100).selectExpr(
                    f"if(id % 3 = 0, {frequent}, id) AS g"
                )
            ),
            "g",
        )
        is None
    )
