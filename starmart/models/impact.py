"""Win probability added (WPA): a common metric for batters, bowlers and fielders, in units of matches won.

Each ball changes the batting team's win probability. The change is credited to the batter, or to the
dismissed player, and its negative is split between the bowler and fielder, so credits sum to zero.

The models are trained on matches with a winner, but score all matches, including ties and super overs.
A ball is left unrated only if its position key is invalid, its runs are invalid, it is a duplicate, or it
belongs to a chase whose target is neither recorded nor derivable from the previous innings.
"""

from pyspark.sql import DataFrame

from starmart.functions.cricket import (
    BALLS_PER_OVER,
    FIELDED_BY,
    LEGAL_BALL,
    REGULAR_PLAY,
    VALID_RUNS,
    SUPER_OVER_WICKETS,
    WICKETS_PER_INNINGS,
)
from starmart.functions.measures import rate, total
from starmart.functions.text import known
from starmart.models.win_probability import (
    CHASE_MODEL,
    FIRST_INNINGS_MODEL,
    BALLS_PER_INNINGS,
    IS_TARGET_REACHABLE,
    balls_left,
    get_chase_targets,
    fit_win_model,
    build_over_states,
)
from starmart.operators.constraints import collect_metrics
from starmart.operators.keys import assign_keys
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    semi_join,
    top_n_per_group,
    union_all,
    anti_join,
    filter_not_null,
)
from starmart.schema import PLAYER_ROLES, POSITION_KEYS
from starmart.session import MAX_GROUP_ROWS, run_concurrently
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse

# The fielder's share of the credit for a wicket: 100% for a run-out, 25% for a catch or stumping.
_FIELDER_CREDIT_SHARE = "if(dismissal_kind = 'run out', 1D, 0.25D)"
_DISCIPLINES = ("batting", "bowling", "fielding")
_INVOLVED_PLAYERS = f"array_distinct(array({', '.join(PLAYER_ROLES)}))"
_RUNS_PER_BALL = "models.mean_total_runs"


def fit_win_models(warehouse: Warehouse, balls: DataFrame, chases: DataFrame) -> None:
    """Fit and save the win models for both innings. The rating is retrospective, so no data is held out."""
    states = stage(build_over_states(balls.filter(REGULAR_PLAY), chases))
    *_, averages = run_concurrently(
        warehouse.spark,
        lambda: fit_win_model(
            warehouse, FIRST_INNINGS_MODEL, states.filter("inning = 1"), "NOT chase_won"
        ),
        lambda: fit_win_model(
            warehouse, CHASE_MODEL, states.filter("inning = 2"), "chase_won"
        ),
        lambda: collect_metrics(
            states, {"runs": f"coalesce(avg(fair_runs) / {BALLS_PER_OVER}, 0)"}
        ),
    )
    warehouse.set_note(_RUNS_PER_BALL, averages["runs"])


def compute_ball_swings(
    warehouse: Warehouse, balls: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return each ratable ball's `swing` (change in the batting team's win probability) and `involved` players.

    Duplicate and conflicting records are first deduplicated by position key, which also bounds the window
    size. A ball with invalid runs still counts towards balls bowled and wickets lost.
    """
    keyed_balls = filter_not_null(balls, POSITION_KEYS).filter(
        f"{REGULAR_PLAY} OR inning > 2"
    )
    deduped = _with_chase_targets(_deduplicate_balls(keyed_balls), matches)

    window = "OVER (PARTITION BY match_id, inning ORDER BY over_no, ball ROWS UNBOUNDED PRECEDING)"
    after = with_columns(
        deduped,
        scored=f"sum(runs) {window}",
        lost=f"sum(wicket) {window}",
        bowled=f"sum(legal) {window}",
    )
    ratable = after.filter("sound AND (inning % 2 = 1 OR target_runs IS NOT NULL)")
    rated = _with_win_probability(warehouse, ratable, "chance_after")
    before = with_columns(
        rated, scored="scored - runs", lost="lost - wicket", bowled="bowled - legal"
    )
    swing_expr = "chance_after - chance_before AS swing"
    return _with_win_probability(warehouse, before, "chance_before").selectExpr(
        *POSITION_KEYS, *_DISCIPLINES, "fielders_share", "involved", swing_expr
    )


def allocate_ball_credits(swings: DataFrame) -> DataFrame:
    """Unpivot each swing into up to three `credit` rows, one per `discipline`, dropping unknown players."""
    return swings.selectExpr(
        "match_id",
        """stack(3, 'batting', batting, swing,
                    'bowling', bowling, -swing * (1 - fielders_share),
                    'fielding', fielding, -swing * fielders_share
           ) AS (discipline, player_name, credit)""",
    ).filter(known("player_name"))


def compute_player_impact(balls: DataFrame, swings: DataFrame) -> DataFrame:
    """Return total credit (`impact`), its breakdown by discipline and a rank (`place`) for each player in `balls`.

    `balls_rated` and `balls_unrated` sum to the number of rows that reference the player. Fielders are credited
    only for wickets, which biases bowler impact negative, so `impact_above_average` subtracts the impact of an
    average player with the same number of balls faced, balls bowled and matches fielded.
    """
    impact_aggs = {
        f"{name}_impact": total(f"if(discipline = '{name}', credit, 0)")
        for name in _DISCIPLINES
    }
    count_aggs = {
        name: f"count_if(discipline = '{name}')"
        for name in ("batting", "bowling", "logged", "rated")
    }
    events = [
        allocate_ball_credits(swings),
        balls.selectExpr(
            "match_id",
            "'logged' AS discipline",
            f"explode({_INVOLVED_PLAYERS}) AS player_name",
        ),
        swings.selectExpr(
            "match_id", "'rated' AS discipline", "explode(involved) AS player_name"
        ),
    ]
    player_events = union_all(events).filter(known("player_name"))
    per_match = aggregate_by(
        player_events, ["player_name", "match_id"], **impact_aggs, **count_aggs
    )
    sum_aggs = {name: f"round(sum({name}), 9)" for name in (*impact_aggs, *count_aggs)}
    players = stage(
        aggregate_by(per_match, ["player_name"], matches="count(match_id)", **sum_aggs)
    )

    units = zip(impact_aggs, ("batting", "bowling", "matches"))
    means = collect_metrics(
        players,
        {
            unit: f"coalesce(try_divide(sum({col}), sum({unit})), 0)"
            for col, unit in units
        },
    )
    impact = " + ".join(impact_aggs)
    expected = " + ".join(f"{unit} * {mean!r}D" for unit, mean in means.items())
    player_impact = players.selectExpr(
        "player_name",
        "matches",
        "rated AS balls_rated",
        "logged - rated AS balls_unrated",
        *impact_aggs,
        f"{impact} AS impact",
        f"{rate(impact, 'matches')} AS impact_per_match",
        f"round({impact} - ({expected}), 9) AS impact_above_average",
    )
    return assign_keys(player_impact, "place", ["-impact", "player_name"])


def _deduplicate_balls(df: DataFrame) -> DataFrame:
    """Keep the highest-sorting record per position key, partitioned by match and sorted in playing order.

    The data is shuffled and sorted once, without duplicating name columns, and downstream windows reuse that order.
    Skewed matches with too many rows for one task are first deduplicated per position key.
    """
    is_fielded_wicket = f"is_wicket = 1 AND {known(FIELDED_BY)}"
    field_exprs = {
        "sound": "sound_runs IS NOT NULL",
        "runs": "coalesce(sound_runs, 0)",
        "wicket": "if(dismissal_kind <=> 'retired hurt', 0, is_wicket)",
        "legal": "legal",
        "batting": f"if(is_wicket = 1 AND {known('player_dismissed')}, player_dismissed, batter)",
        "bowling": "bowler",
        "fielding": f"if({is_fielded_wicket}, {FIELDED_BY}, NULL)",
        "fielders_share": f"if({is_fielded_wicket}, {_FIELDER_CREDIT_SHARE}, 0D)",
        "involved": _INVOLVED_PLAYERS,
    }
    validated = with_columns(
        df, sound_runs=f"if({VALID_RUNS}, total_runs, NULL)", legal=f"int({LEGAL_BALL})"
    )
    records = validated.select(
        *POSITION_KEYS,
        "sound_runs",
        "legal",
        "is_wicket",
        "dismissal_kind",
        *PLAYER_ROLES,
    )
    row_counts = aggregate_by(records, ["match_id"], logged="count(*)")
    skewed_matches = stage(
        row_counts.filter(f"logged > {MAX_GROUP_ROWS.get(df.sparkSession)}")
    )
    if not skewed_matches.isEmpty():
        order_by = [f"{sql} DESC" for sql in field_exprs.values()]
        skewed_deduped = top_n_per_group(
            semi_join(records, skewed_matches, ["match_id"]), POSITION_KEYS, order_by, 1
        )
        records = anti_join(records, skewed_matches, ["match_id"]).unionByName(
            skewed_deduped.drop("place")
        )
    record_struct = (
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in field_exprs.items())})"
    )
    deduped = aggregate_by(
        records.repartition("match_id"), POSITION_KEYS, version=f"max({record_struct})"
    )
    return deduped.select(*POSITION_KEYS, "version.*")


def _with_chase_targets(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add `target_runs` and `chase_balls`, deriving the target from the previous innings if none is recorded."""
    targets = (
        get_chase_targets(matches)
        .filter(IS_TARGET_REACHABLE)
        .select("match_id", "target_runs", "chase_balls")
    )
    fallback = "1 + sum(runs) OVER (PARTITION BY match_id ORDER BY inning RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return with_columns(
        df.join(targets, "match_id", "left"),
        target_runs=f"coalesce(if(inning = 2, target_runs, NULL), {fallback})",
        chase_balls=f"coalesce(chase_balls, {BALLS_PER_INNINGS})",
    )


def _with_win_probability(
    warehouse: Warehouse, states: DataFrame, output_col: str
) -> DataFrame:
    """Add the batting team's win probability, given the `scored`, `lost` and `bowled` running totals.

    A super over is modelled as the last over of a chase. The team batting first in it wins unless the
    opponent exceeds its projected score in a full over.
    """
    remaining = f"if(inning > 2, greatest({BALLS_PER_OVER} - bowled, 0), {balls_left('bowled')})"
    projected_runs = f"scored + if(lost < {SUPER_OVER_WICKETS}, {remaining}, 0) * {warehouse.note(_RUNS_PER_BALL)!r}D"
    sets_target = "(inning > 2 AND inning % 2 = 1)"
    features = states.selectExpr(
        "struct(*) AS state",
        "inning",
        f"if({sets_target}, {projected_runs} + 1, target_runs) AS target_runs",
        f"if({sets_target}, 0, scored) AS scored",
        f"if({sets_target}, 0, lost * if(inning > 2, {WICKETS_PER_INNINGS // SUPER_OVER_WICKETS}, 1)) AS lost",
        f"if({sets_target}, {BALLS_PER_OVER}, {remaining}) AS balls_left",
    )
    predictions = with_columns(features, chase=CHASE_MODEL.prediction(warehouse))
    probability = f"if(inning = 1, {FIRST_INNINGS_MODEL.prediction(warehouse)}, if({sets_target}, 1 - chase, chase))"
    return predictions.selectExpr("state.*", f"{probability} AS {output_col}")
