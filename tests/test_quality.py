from starmart.quality.balls import over_sequence_audit, quarantine_invalid_balls
from starmart.quality.gate import validate_and_load
from tests.rows import ball, create_deliveries_df, source, collect_sorted_tuples


def test_ball_number_bitmask_collisions_are_not_reported_as_duplicates(spark):
    complete_over = [ball(over_no=0, ball=ball_no) for ball_no in range(1, 71)]
    over_with_gaps = [ball(over_no=1, ball=ball_no) for ball_no in (1, 65)]
    assert collect_sorted_tuples(
        over_sequence_audit(create_deliveries_df(spark, complete_over + over_with_gaps))
    ) == [(1, 1, 1, 2, 0, 0, 63)]
