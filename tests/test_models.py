import numpy as np
import pytest

from starmart.inputs import Inputs
from starmart.models import jobs, projection, ratings, styles, win_probability
from starmart.registry import plain_sql
from tests.compare import assert_same_table, run_sql
from tests.rows import (
    ball,
    create_deliveries_df,
    match,
    collect_sorted_tuples,
    write_tables,
)

# (prediction job, label column, prediction column, minimum fraction of variance explained)
PREDICTION_CASES = [
    (jobs.chase_win_probability, "chase_won", "win_probability", 0.35),
    (jobs.first_innings_projection, "final_runs", "projected_runs", 0.5),
    (jobs.match_winner_forecast, "team1_won", "team1_probability", 0.1),
    (jobs.ball_expected_runs, "batsman_runs", "expected_runs", 0.005),
]


@pytest.mark.parametrize("job, outcome, prediction, share", PREDICTION_CASES)
def test_holdout_mse_beats_constant_baseline(
    spark, sample_dir, job, outcome, prediction, share
):
    scored_pdf = job(spark, sample_dir).toArrow().to_pandas()
    labels = scored_pdf[outcome].astype(float)
    assert scored_pdf[prediction].notna().all()
    assert ((scored_pdf[prediction] - labels) ** 2).mean() < (1 - share) * labels.var(
        ddof=0
    )


def make_match_data(match_id, match_date, runs, **outcome):
    overs = [(inning, over_no) for inning in (1, 2) for over_no in (0, 9, 10)]
    deliveries = [
        ball(runs if over_no == 10 else 1, match_id=match_id, inning=n, over_no=over_no)
        for n, over_no in overs
    ]
    return [match(id=match_id, match_date=match_date, **outcome)], deliveries


def test_predictions_fall_back_to_defaults_without_training_data(spark, tmp_path):
    matches, deliveries = make_match_data(1, "2023-01-01", 4)
    data_dir = write_tables(
        tmp_path, raw_matches=matches, raw_deliveries=deliveries * 2
    )
    chase_df, projection_df, forecast_df, expected_runs_df = (
        job(spark, data_dir) for job, *_ in PREDICTION_CASES
    )
    assert collect_sorted_tuples(chase_df) == [
        (1, 0, 148, 0, False, 0.5),
        (1, 9, 146, 0, False, 0.5),
        (1, 10, 138, 0, False, 0.5),
    ]
    assert collect_sorted_tuples(projection_df) == [(1, 4, 0, 12, 4.0)]
    assert collect_sorted_tuples(forecast_df) == [(1, "Reds", "Blues", True, 0.5)]
    assert collect_sorted_tuples(expected_runs_df, "expected_runs") == [(1.0,)] * 12


@pytest.mark.parametrize(
    "job, prediction", [(job, prediction) for job, _, prediction, _ in PREDICTION_CASES]
)
def test_predictions_have_no_lookahead_or_label_leakage(
    spark, tmp_path, job, prediction
):
    """The model is trained on a single match here, so it must also handle a constant label."""
    training_data = make_match_data(1, "2022-12-31", 2)
    results = []
    for runs, outcome in (
        (0, {"result": "runs"}),
        (6, {"result": "wickets", "winner": "Blues"}),
    ):
        matches, deliveries = make_match_data(2, "2023-06-01", runs, **outcome)
        data_dir = write_tables(
            tmp_path / str(runs),
            raw_matches=training_data[0] + matches,
            raw_deliveries=training_data[1] + deliveries,
        )
        scored_df = job(spark, data_dir)
        results.append(
            collect_sorted_tuples(
                (
                    scored_df.where("over_no < 10")
                    if job is jobs.chase_win_probability
                    else scored_df
                ),
                prediction,
            )
        )
    assert results[0] == results[1] != []


def test_scored_rows_are_complete_and_in_range_on_messy_data(spark, messy_dir):
    holdout_deliveries_sql = f"(SELECT * FROM ({plain_sql('dated_balls')}) WHERE match_year >= 2023 AND over_no IS NOT NULL)"
    holdout_matches_sql = f"(SELECT * FROM ({plain_sql('silver_matches_clean')}) WHERE year(match_date) >= 2023)"
    checks = {
        "win_probability BETWEEN 0 AND 1": f"""
            SELECT DISTINCT match_id, over_no,
                   (target_runs - sum(coalesce(total_runs, 0)) OVER w)::BIGINT AS runs_needed,
                   (sum(is_wicket) OVER w)::BIGINT AS wickets, result = 'wickets' AS chase_won
            FROM {holdout_deliveries_sql} JOIN {holdout_matches_sql} ON id = match_id
            WHERE inning = 2 AND target_runs > 0 AND result IN ('runs', 'wickets')
            WINDOW w AS (PARTITION BY match_id ORDER BY over_no)""",
        "projected_runs BETWEEN runs_at_ten AND runs_at_ten + 1e6": f"""
            SELECT match_id, (sum(coalesce(total_runs, 0)) FILTER (over_no < 10))::BIGINT AS runs_at_ten,
                   (sum(is_wicket) FILTER (over_no < 10))::BIGINT AS wickets_at_ten,
                   sum(coalesce(total_runs, 0))::BIGINT AS final_runs
            FROM {holdout_deliveries_sql} WHERE inning = 1 GROUP BY match_id HAVING min(over_no) < 10 AND max(over_no) >= 10""",
        "team1_probability BETWEEN 0 AND 1": f"""
            SELECT id AS match_id, team1, team2, winner = team1 AS team1_won FROM {holdout_matches_sql}
            WHERE team1 <> team2 AND 'NA' NOT IN (team1, team2) AND winner IN (team1, team2)""",
        "expected_runs BETWEEN 0 AND 6": f"""
            SELECT match_id, inning, over_no, ball, batter, bowler, batsman_runs FROM {holdout_deliveries_sql}
            WHERE batsman_runs BETWEEN 0 AND 6 AND batter <> 'NA' AND bowler <> 'NA'""",
    }
    for (job, _, prediction, _), (range_check, query) in zip(
        PREDICTION_CASES, checks.items()
    ):
        scored_df = job(spark, messy_dir)
        assert set(collect_sorted_tuples(scored_df, range_check)) == {(True,)}
        assert_same_table(scored_df.drop(prediction), run_sql(query, messy_dir))


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_adjusted_rates_match_pandas_reference(spark, request, data):
    deliveries_df = Inputs(spark, request.getfixturevalue(data)).balls()
    deliveries_pdf = (
        deliveries_df.where(
            "batsman_runs IS NOT NULL AND batter <> 'NA' AND bowler <> 'NA'"
        )
        .toArrow()
        .to_pandas()
    )
    runs = deliveries_pdf.batsman_runs.astype(float)
    effects = {}
    opponent_effects = 0.0
    for role in ["batter", "bowler"] * 10:
        residuals = (runs - runs.mean() - opponent_effects).groupby(
            deliveries_pdf[role]
        )
        effects[role] = residuals.sum() / (residuals.size() + 60)
        opponent_effects = deliveries_pdf[role].map(effects[role])
    expected = {
        (role, name): pytest.approx(
            (
                len(player_runs),
                100 * player_runs.mean(),
                100 * (runs.mean() + effects[role][name]),
            ),
            rel=1e-9,
        )
        for role in effects
        for name, player_runs in runs.groupby(deliveries_pdf[role])
    }
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            ratings.opposition_adjusted_rates(deliveries_df)
        )
    } == expected


def test_style_clusters_are_compact_and_ordered_by_scoring_rate(spark, sample_dir):
    batters_pdf = jobs.batter_style_clusters(spark, sample_dir).toArrow().to_pandas()
    features = batters_pdf.filter(like="_share")
    centroids = features.groupby(batters_pdf["style"]).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (centroids @ np.array([0, 1, 4, 6])).is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == batters_pdf["style"]).mean() >= 0.95
    assert squared_distances[
        np.arange(len(batters_pdf)), batters_pdf["style"]
    ].sum() <= 0.55 * features.var(ddof=0).sum() * len(batters_pdf)


def test_style_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    runs_per_ball = [0] * 30 + [1] * 15 + [5] * 9 + [6] * 6
    rows = [ball(runs, batter=name) for name in "AB" for runs in runs_per_ball] + [
        ball(4, batter="C")
    ] * 59
    assert collect_sorted_tuples(
        styles.cluster_batter_styles(create_deliveries_df(spark, rows))
    ) == [(name, 60, 0.5, 0.25, 0.0, 0.1, 0) for name in "AB"]
