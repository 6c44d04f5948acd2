"""Incrementally maintained batting and standings marts.

Each mart stores its per-match contributions. A new file replaces the contributions of its matches,
and the delta between old and new is added to the totals in the same transaction, avoiding a full recompute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.functions.measures import total
from starmart.functions.text import known
from starmart.gold.marts import BATTING_METRICS, BATTING_TOTALS
from starmart.gold.names import with_display_name
from starmart.operators.merges import add_to_totals, negate_amounts, replace_groups
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    semi_join,
    union_all,
)
from starmart.session import run_concurrently
from starmart.silver.matches import get_match_dates, explode_match_teams
from starmart.sources.delimited import with_file_id
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse

BATTING_BY_MATCH = "gold.batting_by_match"
BATTING_CAREERS = "gold.batting_careers"
MATCH_RESULTS = "gold.match_results"
RUNS_BY_MATCH = "gold.runs_by_match"
TEAM_YEARS = "gold.team_years"

_RESULT_COLUMNS = ("id", "match_date", "team1", "team2", "winner", "toss_winner")
_TEAM_YEAR_KEY = ("team_name", "match_year")


def init_batting_mart(warehouse: Warehouse, balls: DataFrame) -> None:
    """Build the batting mart from cleaned deliveries, overwriting any existing mart."""
    with warehouse.atomic() as txn:
        by_match = txn.replace(BATTING_BY_MATCH, with_file_id(_batting_by_match(balls)))
        txn.replace(
            BATTING_CAREERS, _sum_by_keys(_career_measures(by_match), ["player_name"])
        )


def update_batting_mart(warehouse: Warehouse, incoming_balls: DataFrame) -> None:
    """Merge incoming deliveries into the mart, subtracting a re-sent match's old contribution from the totals."""
    with warehouse.atomic() as txn:
        incoming = _batting_by_match(incoming_balls, "file_id")
        change = replace_groups(txn, BATTING_BY_MATCH, incoming, "match_id", "file_id")
        deltas = stage(change.difference(_career_measures, ["player_name"]))
        add_to_totals(txn, BATTING_CAREERS, ["player_name"], deltas)


def read_batting_mart(warehouse: Warehouse, player_names: DataFrame) -> DataFrame:
    """Return batting metrics and display names for the stored career totals."""
    careers = with_columns(
        warehouse.read(BATTING_CAREERS),
        total_runs="if(balls_with_runs > 0, total_runs, NULL)",
    )
    named_careers = with_display_name(careers, player_names, "batsman_name")
    return named_careers.selectExpr("player_name", "batsman_name", *BATTING_METRICS)


def init_standings(warehouse: Warehouse, matches: DataFrame, balls: DataFrame) -> None:
    """Build the standings from cleaned matches and deliveries, overwriting any existing standings."""
    with warehouse.atomic() as txn:
        results, runs = run_concurrently(
            warehouse.spark,
            lambda: txn.replace(
                MATCH_RESULTS, with_file_id(matches.select(*_RESULT_COLUMNS))
            ),
            lambda: txn.replace(RUNS_BY_MATCH, with_file_id(_runs_by_match(balls))),
        )
        txn.replace(
            TEAM_YEARS, _sum_by_keys(_team_year_measures(results, runs), _TEAM_YEAR_KEY)
        )


def update_standings(
    warehouse: Warehouse, incoming_matches: DataFrame, incoming_balls: DataFrame
) -> None:
    """Merge a batch into the standings. Runs for a late-arriving match are stored and counted once it arrives."""
    new_results = incoming_matches.select(*_RESULT_COLUMNS, "file_id")
    new_runs = _runs_by_match(incoming_balls, "file_id")
    with warehouse.atomic() as txn:
        before = txn.read(MATCH_RESULTS), txn.read(RUNS_BY_MATCH)
        result_change, run_change = run_concurrently(
            warehouse.spark,
            lambda: replace_groups(txn, MATCH_RESULTS, new_results, "id", "file_id"),
            lambda: replace_groups(txn, RUNS_BY_MATCH, new_runs, "match_id", "file_id"),
        )
        after = txn.read(MATCH_RESULTS), txn.read(RUNS_BY_MATCH)
        changed_ids = stage(
            run_change.added.select("match_id")
            .union(result_change.added.select("id"))
            .distinct()
        )

        def get_changed_measures(results: DataFrame, runs: DataFrame) -> DataFrame:
            results = semi_join(results, changed_ids.toDF("id"), ["id"])
            runs = semi_join(runs, changed_ids, ["match_id"])
            return _team_year_measures(results, runs)

        deltas = get_changed_measures(*after).union(
            negate_amounts(get_changed_measures(*before), _TEAM_YEAR_KEY)
        )
        add_to_totals(txn, TEAM_YEARS, _TEAM_YEAR_KEY, stage(deltas))


def read_standings(warehouse: Warehouse) -> DataFrame:
    """Return the stored standings, excluding team-years with no matches played, even if they have runs."""
    return warehouse.read(TEAM_YEARS).filter("total_matches_played > 0")


def _batting_by_match(balls: DataFrame, *per: str) -> DataFrame:
    """Aggregate by match and batter. Unknown batters are kept so a log with no known batter still replaces its match."""
    return aggregate_by(
        balls,
        ["match_id", "batter", *per],
        **BATTING_TOTALS,
        balls_with_runs="count(batsman_runs)"
    )


def _career_measures(by_match: DataFrame) -> DataFrame:
    return by_match.filter(known("batter")).selectExpr(
        "batter AS player_name", *BATTING_TOTALS, "balls_with_runs"
    )


def _runs_by_match(balls: DataFrame, *per: str) -> DataFrame:
    return aggregate_by(
        balls, ["match_id", "batting_team", *per], runs=total("total_runs")
    )


def _team_year_measures(results: DataFrame, runs: DataFrame) -> DataFrame:
    match_measures = explode_match_teams(results).selectExpr(
        "team_name",
        "year(match_date) AS match_year",
        "1L AS total_matches_played",
        "bigint(winner = team_name) AS total_wins",
        "bigint(toss_winner = team_name) AS toss_wins",
    )
    dated_runs = runs.filter(known("batting_team")).join(
        get_match_dates(results), "match_id"
    )
    run_measures = dated_runs.selectExpr(
        "batting_team AS team_name", "match_year", "runs AS total_runs_this_year"
    )
    return union_all([match_measures, run_measures])


def _sum_by_keys(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate_by(
        measures,
        keys,
        **{column: total(column) for column in measures.columns if column not in keys}
    )
