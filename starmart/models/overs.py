"""Per-over aggregates used as model inputs."""

from pyspark.sql import DataFrame

from starmart.functions.cricket import VALID_RUNS
from starmart.functions.measures import total
from starmart.operators.relational import with_columns, aggregate_by, filter_not_null
from starmart.schema import OVER


def compute_over_totals(balls: DataFrame) -> DataFrame:
    """Aggregate runs and wickets per over, both raw and adjusted for duplicate and invalid records.

    Some logs contain every ball twice. The `fair_` columns are estimates that divide by `copies`, the
    over's rows per ball number, so that duplicates do not inflate the scores a model sees. They also
    exclude runs from balls that fail `VALID_RUNS`, which are counted in `faulty_balls`.
    """
    over_totals = aggregate_by(
        filter_not_null(balls, OVER),
        OVER,
        runs=total("total_runs"),
        wickets="sum(is_wicket)",
        fair_runs=total(f"if({VALID_RUNS}, total_runs, 0)"),
        faulty_balls=f"count_if(NOT {VALID_RUNS})",
        copies="coalesce(try_divide(count(ball), bit_count(bit_or(shiftleft(1L, ball & 63)))), 1)",
    )
    return with_columns(
        over_totals, fair_runs="fair_runs / copies", fair_wickets="wickets / copies"
    )
