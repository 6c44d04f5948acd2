"""Venue and umpire reports."""

from pyspark.sql import DataFrame

from starmart.functions.measures import total
from starmart.functions.text import known, missing_to_null
from starmart.operators.relational import aggregate_by, mode_expr
from starmart.silver.dimensions import venue_city


def venue_profile(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Aggregate match results, toss outcomes and first-innings scores by venue and city."""
    first_innings_scores = aggregate_by(
        balls.filter("inning = 1"), ["match_id AS id"], score=total("total_runs")
    )
    return aggregate_by(
        matches.filter(known("venue")).join(first_innings_scores, "id", "left"),
        ["venue AS venue_name", f"{venue_city()} AS city"],
        matches="count(*)",
        defended="count_if(result = 'runs')",
        chased="count_if(result = 'wickets')",
        chose_field="count_if(toss_decision = 'field')",
        toss_winner_won=f"count_if({known('winner')} AND winner = toss_winner)",
        scored_matches="count(score)",
        average_score="avg(score)",
        highest_score="max(score)",
    )


def umpire_assignments(matches: DataFrame) -> DataFrame:
    """Return the match count, venue count and most frequent colleague per umpire and calendar year."""
    umpire1 = missing_to_null("umpire1")
    umpire2 = f"nullif({missing_to_null('umpire2')}, umpire1)"
    assignments = matches.selectExpr(
        "year(match_date) AS match_year",
        f"{missing_to_null('venue')} AS venue",
        f"stack(2, {umpire1}, {umpire2}, {umpire2}, {umpire1}) AS (umpire_name, colleague)",
    ).filter("umpire_name IS NOT NULL")
    keys = ["umpire_name", "match_year"]
    # Grouping sets aggregate by venue and by colleague in one pass, so each match is counted twice.
    counts = assignments.groupingSets(
        [[*keys, "venue"], [*keys, "colleague"]], *keys, "venue", "colleague"
    ).count()
    return aggregate_by(
        counts,
        keys,
        matches="sum(count) DIV 2",
        venues="count(venue)",
        usual_colleague=mode_expr("colleague", "count", where="colleague IS NOT NULL"),
        matches_together="max(if(colleague IS NULL, 0, count))",
    )
