"""Data quality jobs for the staging tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.inputs import Inputs
from starmart.operators import repair
from starmart.quality import balls, feed, gate, reconciliation, staging
from starmart.silver.deliveries import CAST_RULES
from starmart.silver.matches import VENUE_SHIFT, build_cast_rules
from starmart.storage.warehouse import Warehouse


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict load, and return its stored report of id, uniqueness and width violations."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return gate.validate_and_load(
        warehouse, inputs.raw_matches(), inputs.raw_deliveries(), inputs.player_names()
    )


def find_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw match rows with misaligned columns, for reporting to the upstream provider."""
    return repair.find_shifted_rows(Inputs(spark, data_dir).raw_matches(), VENUE_SHIFT)


def shift_repair_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the state of each match row at every step of the column shift repair."""
    trace = repair.repair_trace(Inputs(spark, data_dir).raw_matches(), VENUE_SHIFT)
    return Warehouse.temporary(spark).replace(staging.REPAIR_TRACE, trace)


def shift_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match rows where the repair applied too few or too many shifts, or nulled the venue."""
    return staging.audit_repairs(Inputs(spark, data_dir).raw_matches())


def staged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, padding, cardinality and length for each column of both staging tables."""
    inputs = Inputs(spark, data_dir)
    match_profile = staging.profile_columns(inputs.raw_matches(), "raw_matches")
    return match_profile.union(
        staging.profile_columns(inputs.raw_deliveries(), "raw_deliveries")
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that cleaning silently casts to null, with their occurrence counts."""
    inputs = Inputs(spark, data_dir)
    repaired = repair.repair_shift(inputs.raw_matches(), VENUE_SHIFT)
    match_failures = staging.find_cast_failures(
        repaired, "raw_matches", build_cast_rules()
    )
    return match_failures.union(
        staging.find_cast_failures(
            inputs.raw_deliveries(), "raw_deliveries", CAST_RULES
        )
    )


def match_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matches and columns that would change under the monolithic variant."""
    return staging.compare_variants(Inputs(spark, data_dir).raw_matches())


def unresolved_team_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team names that fail the dimension lookup, leaving their wins and runs out of the standings."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.find_unresolved_teams(inputs.matches(), inputs.balls())


def match_ball_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile matches with ball logs, flagging records missing on either side and target mismatches."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_matches_with_balls(inputs.matches(), inputs.balls())


def over_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overs with duplicate, conflicting or missing balls."""
    return balls.over_sequence_audit(Inputs(spark, data_dir).balls())


def delivery_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid balls to separate tables, and return the invalid ones with their violation flags."""
    return balls.quarantine_invalid_balls(
        Warehouse.temporary(spark), Inputs(spark, data_dir).balls()
    )


def live_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of duplicates, corrections, late events and timestamp errors in the live feed."""
    return feed.compute_feed_health(Inputs(spark, data_dir).live_deliveries())
