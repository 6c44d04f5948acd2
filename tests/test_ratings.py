import re

import pytest

from starmart.models import ratings
from tests.rows import ball, create_deliveries_df, collect_sorted_tuples


def test_adjusted_rates_avoid_shuffling_by_name_and_are_independent_of_chunk_size(
    spark, monkeypatch, capsys
):
    rows = [
        ball(
            n % 7,
            batter="Busy" if n % 2 else f"Batter {n % 3}",
            bowler=f"Bowler {n % 11}",
        )
        for n in range(60)
    ]
    baseline_df = ratings.opposition_adjusted_rates(
        create_deliveries_df(spark, rows), iterations=2
    )
    baseline_df.explain()
    assert not re.search(
        "Exchange hashpartitioning.*(batter|bowler)#", capsys.readouterr().out
    )

    monkeypatch.setattr(ratings, "_OPPONENTS_PER_ROW", 2)
    chunked_df = ratings.opposition_adjusted_rates(
        create_deliveries_df(spark, rows), iterations=2
    )
    assert collect_sorted_tuples(chunked_df) == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-12))
        for row in collect_sorted_tuples(baseline_df)
    ]
