import random

import pytest

from starmart.operators.lookups import Lookup, lookup_roles_packed
from starmart.silver.jobs import silver_fact_deliveries
from tests.rows import ball, create_df, match, collect_sorted_tuples, write_tables


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_packed_lookups_preserve_all_rows_and_values(spark, large_types):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    session.conf.set("spark.sql.execution.arrow.useLargeVarTypes", large_types)
    rng = random.Random(1)
    keys = {"a": 1, "é": 2, "": 3}
    rows = [
        (n, *rng.choices(["a", "a", "é", "", "A", None], k=2)) for n in range(-100, 200)
    ]
    rows += [(10**12 + n, None, None if n < 50 else "nobody") for n in range(100)]
    df = session.createDataFrame(rows, "id bigint, x string, y string")
    lookup = Lookup(
        create_df(session, "name string, key int", list(keys.items())),
        "name",
        "key",
        small=False,
    )
    result_df = lookup_roles_packed(
        df, "id", lookup, {"x_id": "x", "y_id": "y"}, dropping=["y"]
    )
    assert collect_sorted_tuples(result_df) == [
        (n, x, keys.get(x), keys.get(y)) for n, x, y in rows
    ]
    assert lookup_roles_packed(df.limit(0), "id", lookup, {"x_id": "x"}).isEmpty()


def test_delivery_fact_name_lookup_avoids_row_level_shuffle(
    tight_spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path,
        raw_matches=[match()],
        raw_deliveries=[ball(), ball(ball=2, batter="NA")],
    )
    fact_df = silver_fact_deliveries(tight_spark, data_dir)
    fact_df.explain()
    assert "hashpartitioning((delivery_id" not in capsys.readouterr().out
    assert collect_sorted_tuples(fact_df, "delivery_id", "batting_team", "batter") == [
        (1, "Reds", "A Ash"),
        (2, "Reds", None),
    ]
