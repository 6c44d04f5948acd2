import random
from collections import defaultdict
from itertools import combinations, product

import pytest
from pyspark.errors import PySparkException

from starmart.operators import constraints
from starmart.operators.components import connected_components
from starmart.operators.keys import assign_keys, sort_for_numbering
from starmart.operators.lookups import Lookup, fits_broadcast, lookup_roles
from starmart.operators.near_matches import find_one_edit_edges
from starmart.operators.ordered import OrderedScan, scan_in_order
from starmart.operators.relational import (
    keep_latest_version,
    semi_join,
    union_roles,
    anti_join,
)
from tests.brute_force import edit_distance, find_connected_components
from tests.rows import create_df, collect_sorted_tuples


def test_surrogate_keys_are_independent_of_input_order(either_spark):
    names = [(f"name {n:03}",) for n in range(200)] + [(None,)] + [("name 100",)] * 100
    expected = [
        (key, *row)
        for key, row in enumerate(sorted(names, key=lambda row: row[0] or ""), 5)
    ]
    for num_partitions in (1, 7):
        random.Random(num_partitions).shuffle(names)
        df = create_df(either_spark, "name string", names).repartition(num_partitions)
        assert (
            collect_sorted_tuples(assign_keys(df, "key", ["name"], start=5)) == expected
        )


def test_sort_for_numbering_spreads_duplicates_across_partitions(tight_spark):
    df = tight_spark.range(0, 9000, numPartitions=12).selectExpr("'same' AS name")
    partition_sizes_df = (
        sort_for_numbering(df, ["name"])
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 4500


def test_assign_keys_raises_on_overflow(spark):
    with pytest.raises(PySparkException, match="outgrown"):
        assign_keys(
            spark.range(3), "key", ["id"], start=2**31 - 2, key_type="int"
        ).collect()


@pytest.mark.parametrize("small", [True, False])
def test_lookups_preserve_all_rows(spark, small):
    rng = random.Random(1)
    keys = {"a": 1, "b": 2, "": 3}
    rows = [
        (n, *rng.choices(["a", "a", "a", "b", "", "A", None], k=2))
        for n in range(-300, 700)
    ]
    rows.append((10**12, None, "nobody"))
    lookup = Lookup(
        create_df(spark, "name string, key int", list(keys.items())),
        "name",
        "key",
        small,
    )
    result_df = lookup_roles(
        create_df(spark, "id bigint, x string, y string", rows),
        "id",
        lookup,
        {"x_id": "x", "y_id": "y"},
    )
    assert collect_sorted_tuples(result_df) == [
        (n, x, y, keys.get(x), keys.get(y)) for n, x, y in rows
    ]


def test_fits_broadcast_uses_measured_size(spark):
    def create_text_df(num_rows):
        return spark.range(num_rows).selectExpr(
            "repeat(string(id % 10), 100000) AS text"
        )

    assert fits_broadcast(create_text_df(10))
    assert not fits_broadcast(create_text_df(1000))


def test_ordered_scan_matches_python_reference(either_spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot"] * 40 + ["warm"] * 8 + list("abcdefgh")),
            n,
            rng.randint(-3, 9),
        )
        for n in range(150)
    ]
    scan = OrderedScan(
        ["name"],
        ["day"],
        {"so_far": "runs"},
        {"recent": "sum(runs) OVER ({window} ROWS 2 PRECEDING)"},
        lookback=2,
    )
    runs_by_name, expected = defaultdict(list), []
    for name, day, runs in rows:
        runs_by_name[name].append(runs)
        expected.append(
            (name, day, runs, sum(runs_by_name[name]), sum(runs_by_name[name][-3:]))
        )
    assert collect_sorted_tuples(
        scan_in_order(
            create_df(either_spark, "name string, day int, runs int", rows), scan
        )
    ) == sorted(expected)


def test_connected_components_handles_chains_hubs_and_cycles(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1400)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)
    ]
    edges += [(3000, 3001), (3001, 3000), (3000, 3001), (4000, 4000), (5000, None)]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, "x int, y int", edges), "x", "y"
    ).collect():
        nodes_by_component[component].append(node)
    expected = find_connected_components(
        (x, y) for x, y in edges if y is not None and x != y
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, set(expected.values()))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_one_edit_edges_match_brute_force_edit_distance(spark):
    """Each pair of strings has its own blocking key, so pairs are compared independently."""
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product("a\U0001f3cf", repeat=length)
    ]
    pairs = [
        *combinations(texts, 2),
        ("same", "same"),
        ("x" * 900 + "y" * 900, "x" * 900 + "z" + "y" * 900),
    ]
    rows = [
        (block, 2 * block + side, pair[side])
        for block, pair in enumerate(pairs)
        for side in (0, 1)
    ]
    edges_df = find_one_edit_edges(
        create_df(spark, "block int, node int, text string", rows),
        "node",
        "text",
        ["block"],
    )
    expected_edges = {
        (2 * block, 2 * block + 1)
        for block, pair in enumerate(pairs)
        if edit_distance(*pair) <= 1
    }
    assert {tuple(sorted(edge)) for edge in edges_df.collect()} == expected_edges


def test_constraint_rules_count_violations(spark):
    df = create_df(
        spark,
        "id int, name string",
        [(1, "ééé"), (1, "four"), (None, None), (None, "a"), (9, "b")],
    )
    rules = {
        "null": constraints.null_count_expr("id"),
        "repeated": constraints.unique("id"),
        "wide": constraints.too_long_count_expr("name", 3),
        "orphan": constraints.orphan_count_expr("id", 8),
    }
    report_df = constraints.check_constraints(df, rules)
    assert dict(report_df.collect()) == {
        "null": 2,
        "repeated": 2,
        "wide": 1,
        "orphan": 1,
    }


def test_duplicate_dense_keys_are_counted_exactly(spark):
    keys_df = spark.range(1, 1000).union(spark.range(60, 70)).union(spark.range(64, 65))
    assert constraints.collect_counts_with_duplicates(
        keys_df, "id", {"rows": "count(*)"}
    ) == {"rows": 1010, "repeated_keys": 11}


def test_union_roles_latest_version_and_null_safe_joins(spark):
    rows = [("x", "y", 1), ("x", None, 1), (None, "z", 2), ("x", "a", 0)]
    df = create_df(spark, "a string, b string, version int", rows)
    null_key_df = create_df(spark, "a string", [(None,)])
    assert collect_sorted_tuples(union_roles(df, ["a", "b"], "name")) == [
        ("a",),
        ("x",),
        ("y",),
        ("z",),
    ]
    assert collect_sorted_tuples(keep_latest_version(df, ["a"], "version", ["b"])) == [
        (None, "z", 2),
        ("x", None, 1),
    ]
    assert (
        semi_join(df, null_key_df, ["a"]).count(),
        anti_join(df, null_key_df, ["a"]).count(),
    ) == (1, 3)
