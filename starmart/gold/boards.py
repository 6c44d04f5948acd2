"""Dashboard leaderboards and player reports, using the same metric definitions as the marts."""

from pyspark.sql import DataFrame

from starmart.functions.cricket import FIELDED_BY
from starmart.functions.measures import total
from starmart.functions.text import MISSING, fold_case, known
from starmart.gold.marts import (
    BATTING_METRICS,
    BATTING_TOTALS,
    BOWLING_TOTALS,
    ECONOMY_RATE,
    MIN_BALLS_BOWLED,
)
from starmart.gold.names import with_display_name
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    mode_expr,
    top_n_per_group,
    union_all,
)
from starmart.silver.matches import explode_match_teams

LEADERBOARD_SIZE = 10


def career_leaderboards(
    balls: DataFrame,
    matches: DataFrame,
    player_names: DataFrame,
    top_n: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Rank the all-time leaders in runs, wickets and wins, breaking ties on `score` by lower `volume`."""
    batters = aggregate_by(
        balls.filter(known("batter")), ["batter AS player_name"], **BATTING_TOTALS
    )
    batting = batters.filter("total_runs IS NOT NULL").selectExpr(
        "'batting' AS board",
        "player_name",
        "total_runs AS score",
        "balls_faced AS volume",
    )
    bowlers = aggregate_by(
        balls.filter(known("bowler")), ["bowler AS player_name"], **BOWLING_TOTALS
    )
    bowling = bowlers.filter(f"balls_bowled >= {MIN_BALLS_BOWLED}").selectExpr(
        "'bowling' AS board",
        "player_name",
        "total_wickets AS score",
        "balls_bowled AS volume",
    )
    teams = aggregate_by(
        explode_match_teams(matches),
        ["'teams' AS board", "team_name"],
        score="count_if(winner = team_name)",
        volume="count(*)",
    )
    entries = with_columns(
        union_all([batting, bowling, teams]), name="coalesce(player_name, team_name)"
    )
    leaders = top_n_per_group(
        entries, ["board"], ["score DESC", "volume", "name"], top_n
    )
    return with_display_name(leaders, player_names, "full_name").selectExpr(
        "board",
        "place",
        "name",
        "coalesce(full_name, name) AS display_name",
        "score",
        "volume",
    )


def season_batting_leaderboard(
    balls: DataFrame,
    matches: DataFrame,
    player_names: DataFrame,
    top_n: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Rank the top run scorers per season, breaking ties by fewer balls faced."""
    totals = _season_totals(
        balls,
        matches,
        "batter",
        {**BATTING_TOTALS, "total_runs": total("batsman_runs")},
    )
    leaders = top_n_per_group(
        totals, ["season"], ["total_runs DESC", "balls_faced", "player_name"], top_n
    )
    enriched = with_display_name(leaders, player_names, "batsman_name")
    return enriched.selectExpr(
        "season", "place", "player_name", "batsman_name", *BATTING_METRICS
    )


def season_bowling_leaderboard(
    balls: DataFrame,
    matches: DataFrame,
    player_names: DataFrame,
    top_n: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Rank the top wicket takers per season, breaking ties by lower economy rate."""
    runs_conceded_expr = f"{total('total_runs')} - {total('extra_runs')}"
    totals = _season_totals(
        balls,
        matches,
        "bowler",
        {**BOWLING_TOTALS, "runs_conceded": runs_conceded_expr},
    )
    qualified = with_columns(
        totals.filter(f"balls_bowled >= {MIN_BALLS_BOWLED}"), economy_rate=ECONOMY_RATE
    )
    leaders = top_n_per_group(
        qualified,
        ["season"],
        ["total_wickets DESC", "economy_rate", "player_name"],
        top_n,
    )
    metric_columns = ("balls_bowled", "total_wickets", "runs_conceded", "economy_rate")
    enriched = with_display_name(leaders, player_names, "bowler_name")
    return enriched.select(
        "season", "place", "player_name", "bowler_name", *metric_columns
    )


def award_winner_roll(matches: DataFrame, player_names: DataFrame) -> DataFrame:
    """Summarize player-of-the-match awards per player. The full name is null for players not in the curated list."""
    awards = aggregate_by(
        matches.filter(known("player_of_match")),
        ["player_of_match AS player_name"],
        awards="count(*)",
        seasons="count(DISTINCT season)",
        first_award="min(match_date)",
        last_award="max(match_date)",
    )
    enriched = awards.join(player_names, "player_name", "left")
    return enriched.select(
        "player_name",
        "player_fullname",
        "awards",
        "seasons",
        "first_award",
        "last_award",
    )


def batting_mart_case_insensitive(balls: DataFrame) -> DataFrame:
    """Aggregate career batting by case-insensitive player name, reporting the most frequent spelling."""
    by_spelling = aggregate_by(balls, ["batter"], **BATTING_TOTALS)
    by_player = aggregate_by(
        by_spelling.filter(f"lower(batter) <> '{MISSING.lower()}'"),
        [f"{fold_case('batter')} AS name_key"],
        player_name=mode_expr("batter", "balls_faced"),
        spellings="count(*)",
        **{name: f"sum({name})" for name in BATTING_TOTALS},
    )
    return by_player.selectExpr(
        "name_key", "player_name", "spellings", *BATTING_METRICS
    )


def fielding_mart(balls: DataFrame, player_names: DataFrame) -> DataFrame:
    """Count career catches, stumpings and run-outs. Caught and bowled counts as a catch for the bowler."""
    dismissals = with_columns(
        balls.filter("is_wicket = 1"), player_name=FIELDED_BY
    ).filter(known("player_name"))
    count_exprs = {
        "catches": "count_if(dismissal_kind IN ('caught', 'caught and bowled'))",
        "stumpings": "count_if(dismissal_kind = 'stumped')",
        "run_outs": "count_if(dismissal_kind = 'run out')",
        "dismissals": "count(*)",
    }
    enriched = with_display_name(
        aggregate_by(dismissals, ["player_name"], **count_exprs),
        player_names,
        "fielder_name",
    )
    return enriched.select("player_name", "fielder_name", *count_exprs)


def _season_totals(
    balls: DataFrame, matches: DataFrame, player_column: str, measures: dict[str, str]
) -> DataFrame:
    """Aggregate additive measures by season and player, pre-aggregating per match before the join."""
    per_match = aggregate_by(
        balls.filter(known(player_column)),
        ["match_id", f"{player_column} AS player_name"],
        **measures,
    )
    seasons = matches.selectExpr("id AS match_id", "season").filter(
        "season IS NOT NULL"
    )
    sum_exprs = {name: f"sum({name})" for name in measures}
    return aggregate_by(
        per_match.join(seasons, "match_id"), ["season", "player_name"], **sum_exprs
    )
