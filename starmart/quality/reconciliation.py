"""Reconciliation checks between matches and ball logs."""

from pyspark.sql import DataFrame

from starmart.functions.text import known
from starmart.operators.relational import aggregate_by, union_all, anti_join
from starmart.schema import TEAM_ROLES
from starmart.silver.dimensions import team_members


def find_unresolved_teams(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Return the team names, by role, that never appear as `team1` or `team2` and so have no dimension key."""
    match_teams = matches.selectExpr(
        "id AS match_id", "toss_winner", "winner", "1L AS fact_rows"
    )
    ball_teams = aggregate_by(balls, ["match_id", *TEAM_ROLES], fact_rows="count(*)")
    team_references = [
        df.unpivot(["match_id", "fact_rows"], None, "role", "team_name")
        for df in (match_teams, ball_teams)
    ]
    reference_counts = aggregate_by(
        union_all(team_references).filter(known("team_name")),
        ["role", "team_name"],
        fact_rows="sum(fact_rows)",
        matches="count(DISTINCT match_id)",
        first_match_id="min(match_id)",
    )
    return anti_join(reference_counts, team_members(matches), ["team_name"])


def reconcile_matches_with_balls(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Check that each match id exists in both inputs and that its target is the first-innings runs plus one.

    Revised targets (e.g. after rain) cannot be compared with the first innings.
    """
    ball_totals = aggregate_by(
        balls,
        ["match_id"],
        balls="count(*)",
        first_innings_runs="sum(if(inning = 1, coalesce(total_runs, 0), NULL))",
    ).filter("match_id IS NOT NULL")
    match_targets = matches.selectExpr(
        "id AS match_id", "target_runs", f"{known('method')} AS revised"
    )
    status_expr = """CASE WHEN revised IS NULL THEN 'no_match'
                     WHEN balls IS NULL THEN 'no_balls'
                     WHEN first_innings_runs IS NULL OR coalesce(target_runs, 0) <= 0 OR revised THEN 'not_comparable'
                     WHEN target_runs = first_innings_runs + 1 THEN 'agrees'
                     ELSE 'differs' END"""
    return ball_totals.join(match_targets, "match_id", "full").selectExpr(
        "match_id",
        "coalesce(balls, 0) AS balls",
        "first_innings_runs",
        "target_runs",
        f"{status_expr} AS status",
    )
