from bisect import bisect_left, bisect_right

import pytest

from starmart.analytics import estimates
from starmart.inputs import Inputs
from starmart.registry import plain_sql
from tests.compare import run_sql


@pytest.fixture(params=["sample_dir", "messy_dir"])
def inputs(spark, request):
    return Inputs(spark, request.getfixturevalue(request.param))


def test_quantiles_are_observed_scores_within_rank_tolerance(inputs):
    exact_scores = run_sql(
        f"""SELECT match_year, inning, list(score ORDER BY score) AS scores
            FROM (SELECT match_year, inning, match_id, sum(coalesce(total_runs, 0))::BIGINT AS score
                  FROM ({plain_sql("dated_balls")}) WHERE inning IN (1, 2) GROUP BY ALL)
            GROUP BY ALL""",
        inputs.data_dir,
    )
    scores_by_group = {
        (row["match_year"], row["inning"]): row["scores"]
        for row in exact_scores.to_pylist()
    }
    quantile_rows = estimates.innings_quantiles(
        inputs.balls(), inputs.matches()
    ).collect()
    assert {row[:2]: row.innings for row in quantile_rows} == {
        group: len(scores) for group, scores in scores_by_group.items()
    }
    for row in quantile_rows:
        scores = scores_by_group[row[:2]]
        for percentile in (10, 50, 90, 99):
            score = row[f"p{percentile}"]
            rank = percentile / 100 * len(scores)
            assert score in scores
            assert bisect_left(scores, score) <= rank <= bisect_right(scores, score) + 1
