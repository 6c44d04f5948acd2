"""Batting, bowling and standings marts.

Each mart is a single SQL query that backs both a catalog view and a DataFrame function. Facts are
pre-aggregated by key, so joins process one row per player, or per match and team.

The metrics are simpler than standard cricket scoring: every row counts as a ball, including wides,
bowlers are charged no extras and credited with every wicket, and overs are decimal (7 balls = 1.2).
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmart import tables
from starmart.functions.cricket import BALLS_PER_OVER
from starmart.functions.measures import rounded_rate
from starmart.storage.warehouse import Warehouse

# Less than one over is too small a sample for meaningful bowling metrics.
MIN_BALLS_BOWLED = 6

BATTING_TOTALS = {
    "balls_faced": "count(*)",
    "total_runs": "sum(batsman_runs)",
    "total_fours": "count_if(batsman_runs = 4)",
    "total_sixes": "count_if(batsman_runs = 6)",
}
BOWLING_TOTALS = {
    "balls_bowled": "count(*)",
    "runs_conceded": "sum(total_runs) - sum(extra_runs)",
    "total_wickets": "sum(is_wicket)",
}

ECONOMY_RATE = rounded_rate("runs_conceded", "balls_bowled", per=BALLS_PER_OVER)

# Mart output columns, derived from the aggregates above.
BATTING_METRICS = (
    "balls_faced",
    "total_runs",
    f"{rounded_rate('total_runs', 'balls_faced', per=100)} AS strike_rate",
    "total_fours",
    "total_sixes",
)
BOWLING_METRICS = (
    "balls_bowled",
    f"{rounded_rate('balls_bowled', str(BALLS_PER_OVER), places=1)} AS overs_bowled",
    "runs_conceded",
    "total_wickets",
    f"{ECONOMY_RATE} AS economy_rate",
)


def _select_list(measures: Mapping[str, str]) -> str:
    return ", ".join(f"{expr} AS {alias}" for alias, expr in measures.items())


_BATTING_SQL = f"""
SELECT player_id, player_name, player_fullname AS batsman_name, {", ".join(BATTING_METRICS)}
FROM (SELECT batter_id, {_select_list(BATTING_TOTALS)} FROM {{deliveries}} GROUP BY batter_id)
JOIN {{players}} ON player_id = batter_id
"""

_BOWLING_SQL = f"""
SELECT player_id, player_name, player_fullname AS bowler_name, {", ".join(BOWLING_METRICS)}
FROM (SELECT bowler_id, {_select_list(BOWLING_TOTALS)} FROM {{deliveries}} GROUP BY bowler_id)
JOIN {{players}} ON player_id = bowler_id
WHERE balls_bowled >= {{min_balls}}
"""

# Explode to one row per team to avoid a join on "team1 or team2", which would force a nested loop join.
_TEAM_YEAR_RESULTS_SQL = """
SELECT team_id, year(match_date) AS match_year, count(*) AS total_matches_played,
       count_if(winner_id = team_id) AS total_wins, count_if(toss_winner_id = team_id) AS toss_wins
FROM (SELECT *, explode(array_distinct(array(team1_id, team2_id))) AS team_id FROM {matches})
GROUP BY ALL
"""

_TEAM_YEAR_RUNS_SQL = """
SELECT team_id, year(match_date) AS match_year, sum(runs) AS runs
FROM (SELECT match_id, batting_team_id AS team_id, sum(total_runs) AS runs FROM {deliveries} GROUP BY ALL)
JOIN {matches} USING (match_id)
GROUP BY ALL
"""

_STANDINGS_SQL = f"""
SELECT team_name, match_year, total_matches_played, total_wins, toss_wins, coalesce(runs, 0) AS total_runs_this_year
FROM ({_TEAM_YEAR_RESULTS_SQL}) AS results
LEFT JOIN ({_TEAM_YEAR_RUNS_SQL}) AS scoring USING (team_id, match_year)
JOIN {{teams}} USING (team_id)
"""

_VIEWS = {
    tables.BATTING_MART: _BATTING_SQL,
    tables.BOWLING_MART: _BOWLING_SQL,
    tables.STANDINGS_MART: _STANDINGS_SQL,
}
_SOURCES = {
    "deliveries": tables.FACT_DELIVERIES,
    "matches": tables.FACT_MATCHES,
    "players": tables.DIM_PLAYERS,
    "teams": tables.DIM_TEAMS,
}


def batting_mart(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Compute career balls, runs, strike rate and boundaries per batter from the delivery fact table."""
    return deliveries.sparkSession.sql(
        _BATTING_SQL, deliveries=deliveries, players=players
    )


def bowling_mart(
    deliveries: DataFrame, players: DataFrame, min_balls: int = MIN_BALLS_BOWLED
) -> DataFrame:
    """Compute career balls, overs, runs conceded, wickets and economy for bowlers with at least `min_balls`."""
    return deliveries.sparkSession.sql(
        _BOWLING_SQL, deliveries=deliveries, players=players, min_balls=min_balls
    )


def team_year_results(matches: DataFrame) -> DataFrame:
    """Count matches, wins and toss wins per team key and calendar year from the match fact table."""
    return matches.sparkSession.sql(_TEAM_YEAR_RESULTS_SQL, matches=matches)


def team_year_runs(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Sum runs, including extras, per batting team key and calendar year. Orphan deliveries are excluded."""
    return matches.sparkSession.sql(
        _TEAM_YEAR_RUNS_SQL, matches=matches, deliveries=deliveries
    )


def standings_mart(
    matches: DataFrame, deliveries: DataFrame, teams: DataFrame
) -> DataFrame:
    """Compute matches, wins, toss wins and runs per team and calendar year. Matches with a null date add no runs."""
    return matches.sparkSession.sql(
        _STANDINGS_SQL, matches=matches, deliveries=deliveries, teams=teams
    )


def publish_marts(warehouse: Warehouse) -> None:
    """Register the stored bronze and silver tables in the catalog and create the three mart views.

    This only needs to run once. Later loads become visible atomically on the next read of a view.
    """
    table_refs = {
        alias: f"{{{table.replace('.', '_')}}}" for alias, table in _SOURCES.items()
    }
    views = {
        view: query.format(min_balls=MIN_BALLS_BOWLED, **table_refs)
        for view, query in _VIEWS.items()
    }
    warehouse.publish(
        filter(warehouse.has, (*tables.BRONZE_TABLES, *tables.SILVER_TABLES)), views
    )
