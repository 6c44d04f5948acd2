"""Tests for physical plan properties that results on small datasets cannot reveal."""

import re

import pytest

from starmart.inputs import Inputs
from starmart.operators.lookups import Lookup, lookup_roles
from starmart.operators.merges import filter_by_keys
from starmart.operators.relational import skew_join
from starmart.registry import discover_jobs
from starmart.sources.delimited import read_lines
from starmart.storage.scratch import stage

JOBS = discover_jobs()
REPORT_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == "starmart.analytics.jobs"
]
LEADERBOARD_JOBS = [
    "career_leaderboards",
    "season_batting_leaderboard",
    "season_bowling_leaderboard",
    "fastest_fifties",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        *REPORT_JOBS,
        "gold_team_standings",
        "over_sequence_audit",
        "staged_column_profile",
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, messy_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, messy_dir))
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(
        r"SinglePartition.*\n(?!.*keys=\[\], functions=\[partial_)", plan
    )


@pytest.mark.parametrize(
    "name", ["matches_shift_repair", "matches_surplus_repair", "shift_repair_audit"]
)
def test_repair_needs_no_shuffle(spark, messy_dir, plan_of, name):
    assert "Exchange" not in plan_of(JOBS[name](spark, messy_dir))


@pytest.mark.parametrize("name", LEADERBOARD_JOBS)
def test_leaderboards_apply_top_n_limit_before_shuffle(spark, messy_dir, plan_of, name):
    assert "row_number(), 10, Partial" in plan_of(JOBS[name](spark, messy_dir))


def test_matches_are_deduplicated_before_shuffle(spark, messy_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(Inputs(spark, messy_dir).matches())


def test_cleaning_prunes_unused_columns_and_parses_once(spark, messy_dir, plan_of):
    selected_df = (
        Inputs(spark, messy_dir)
        .balls()
        .filter("over_no BETWEEN 1 AND 5")
        .select("batter", "over_no")
    )
    plan = plan_of(selected_df, "formatted")
    assert "ReadSchema: struct<over_no:string,batter:string>" in plan
    assert plan.count("RLIKE") == 1


def test_selective_filter_runs_before_type_conversion(spark, messy_dir, plan_of):
    above_filter, filter_and_scan = plan_of(
        Inputs(spark, messy_dir).balls(is_wicket=1)
    ).split("Filter ", 1)
    assert "RLIKE" in above_filter and "RLIKE" not in filter_and_scan


@pytest.mark.parametrize("key", ["id", "timestamp_micros(id)", "lpad(id, 3, '0')"])
def test_key_range_filter_is_pushed_down_to_parquet_scan(spark, plan_of, key):
    staged_df = stage(spark.range(0, 200, numPartitions=20).selectExpr(f"{key} AS key"))
    filtered_df = filter_by_keys(
        staged_df, spark.range(150, 160).selectExpr(f"{key} AS key"), ["key"]
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(key.*LessThanOrEqual\(key",
        plan_of(filtered_df, "formatted"),
    )
    assert filtered_df.count() == 10
    assert filter_by_keys(staged_df, staged_df.limit(0), ["key"]).isEmpty()


def test_large_dimension_lookup_shuffles_input_once_for_all_roles(tight_spark, plan_of):
    df = tight_spark.range(1000).selectExpr(
        "id", "string(id % 7) AS a", "string(id % 5) AS b"
    )
    lookup = Lookup(
        tight_spark.range(9).selectExpr("string(id) AS name", "id AS key"),
        "name",
        "key",
        small=False,
    )
    keyed_df = lookup_roles(
        lookup_roles(df, "id", lookup, {"x": "a", "y": "b"}), "id", lookup, {"z": "a"}
    )
    plan = plan_of(keyed_df)
    assert "Broadcast" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\(\(id#\d+L div", plan)) == 1


def test_read_lines_avoids_python_udfs_and_shuffles(spark, messy_dir, plan_of):
    assert not re.search(
        "Python|Exchange",
        plan_of(read_lines(spark, Inputs(spark, messy_dir).delivery_files())),
    )


def test_expected_runs_scoring_shuffles_deliveries_once(
    tight_spark, messy_dir, plan_of
):
    shuffles = re.findall(
        "Exchange hashpartitioning",
        plan_of(JOBS["ball_expected_runs"](tight_spark, messy_dir)),
    )
    assert len(shuffles) == len(
        ["the balls", "the effects per match, batter and bowler"]
    )


def test_adjusted_rates_do_not_force_hash_join(tight_spark, messy_dir, plan_of):
    assert "HashJoin" not in plan_of(
        JOBS["opposition_adjusted_rates"](tight_spark, messy_dir)
    )


def test_skew_join_splits_hot_key_even_when_grouping_by_join_key(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 1) AS key", "id AS value"
    )
    totals_df = (
        skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], "inner")
        .groupBy("key")
        .sum("value", "count")
    )
    totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


def test_partnerships_avoid_broadcast_joins(spark, messy_dir, plan_of):
    partnerships_df = JOBS["batting_partnerships"](spark, messy_dir)
    assert partnerships_df.collect()
    assert "Broadcast" not in plan_of(partnerships_df)
