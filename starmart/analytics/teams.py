"""Team reports: league tables, toss advantage, head-to-head records and winning streaks."""

from pyspark.sql import DataFrame

from starmart.functions.cricket import (
    BALLS_PER_OVER,
    HAS_WINNER,
    LEGAL_BALL,
    HAS_VALID_TEAMS,
)
from starmart.functions.measures import rate, total
from starmart.operators.ordered import OrderedScan, scan_in_order
from starmart.operators.relational import with_columns, aggregate_by
from starmart.silver.matches import explode_match_teams

POINTS_FOR_WIN = 2
POINTS_FOR_NO_RESULT = 1


def season_points_table(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Compute league points and net run rate per team and season. Net run rate excludes super overs."""
    league_matches = matches.filter(
        f"match_type = 'League' AND season IS NOT NULL AND {HAS_VALID_TEAMS}"
    )
    match_teams = league_matches.selectExpr(
        "id AS match_id",
        "season",
        "winner",
        "stack(2, team1, team2, team2, team1) AS (batting_team, opponent)",
    )
    team_scores = aggregate_by(
        balls.filter("inning IN (1, 2)"),
        ["match_id", "batting_team"],
        runs=total("total_runs"),
        legal_balls=f"count_if({LEGAL_BALL})",
    )
    # Emit two rows per innings so that it counts for the batting team and against the opponent.
    team_innings = match_teams.join(
        team_scores, ["match_id", "batting_team"], "left"
    ).selectExpr(
        "*", "stack(2, batting_team, true, opponent, false) AS (team_name, batted)"
    )
    won_expr = "count_if(batted AND winner = team_name)"
    lost_expr = "count_if(batted AND winner = opponent)"
    no_result_expr = f"(count_if(batted) - {won_expr} - {lost_expr})"
    standings = aggregate_by(
        team_innings,
        ["season", "team_name"],
        played="count_if(batted)",
        won=won_expr,
        lost=lost_expr,
        no_result=no_result_expr,
        points=f"{POINTS_FOR_WIN} * {won_expr} + {POINTS_FOR_NO_RESULT} * {no_result_expr}",
        runs_for=total("if(batted, runs, 0)"),
        balls_for=total("if(batted, legal_balls, 0)"),
        runs_against=total("if(batted, 0, runs)"),
        balls_against=total("if(batted, 0, legal_balls)"),
    )
    run_rate_for, run_rate_against = (
        rate(f"runs_{suffix}", f"balls_{suffix}", per=BALLS_PER_OVER)
        for suffix in ("for", "against")
    )
    return with_columns(standings, net_run_rate=f"{run_rate_for} - {run_rate_against}")


def toss_advantage(matches: DataFrame) -> DataFrame:
    """Compute the toss winner's win rate per year and toss decision, with a z-score against a 50% baseline."""
    valid_matches = matches.filter(
        f"{HAS_WINNER} AND toss_winner IN (team1, team2) AND toss_decision IN ('bat', 'field')"
    )
    counts = aggregate_by(
        valid_matches,
        ["year(match_date) AS match_year", "toss_decision"],
        matches="count(*)",
        toss_winner_won="count_if(winner = toss_winner)",
    )
    return with_columns(
        counts,
        win_share=rate("toss_winner_won", "matches"),
        z_score="(2 * toss_winner_won - matches) / sqrt(matches)",
    )


def team_head_to_head(matches: DataFrame) -> DataFrame:
    """Return the head-to-head record and latest match for each pair of teams that have played each other."""
    matchups = with_columns(
        matches.filter(HAS_VALID_TEAMS),
        team_a="least(team1, team2)",
        team_b="greatest(team1, team2)",
        winner="if(winner IN (team1, team2), winner, NULL)",
    )
    latest_match_expr = "max(struct(match_date, id, winner))"
    return aggregate_by(
        matchups,
        ["team_a", "team_b"],
        matches="count(*)",
        team_a_wins="count_if(winner = team_a)",
        team_b_wins="count_if(winner = team_b)",
        undecided="count_if(winner IS NULL)",
        last_match_id=f"{latest_match_expr}.id",
        last_match_date=f"{latest_match_expr}.match_date",
        last_winner=f"{latest_match_expr}.winner",
    )


def team_win_streaks(matches: DataFrame) -> DataFrame:
    """Compute each team's longest and current winning streaks by grouping on a running count of non-wins."""
    team_results = explode_match_teams(
        matches.filter("match_date IS NOT NULL")
    ).selectExpr("team_name", "match_date", "id", "winner <=> team_name AS won")
    streak_scan = OrderedScan(
        ["team_name"], ["match_date", "id"], totals={"setbacks": "int(NOT won)"}
    )
    streaks = aggregate_by(
        scan_in_order(team_results, streak_scan),
        ["team_name", "setbacks"],
        matches="count(*)",
        wins="count_if(won)",
        first_win="min(if(won, match_date, NULL))",
        last_win="max(if(won, match_date, NULL))",
    )
    longest_streak_expr = (
        "max(struct(wins, -setbacks AS earliness, first_win, last_win))"
    )
    return aggregate_by(
        streaks,
        ["team_name"],
        matches="sum(matches)",
        longest_streak="max(wins)",
        streak_from=f"{longest_streak_expr}.first_win",
        streak_to=f"{longest_streak_expr}.last_win",
        current_streak="max_by(wins, setbacks)",
    )
