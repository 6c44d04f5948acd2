import re

from starmart import tables
from starmart.plans.jobs import warehouse_reload
from tests.rows import (
    BALL_HEADER,
    as_line,
    ball,
    match,
    collect_sorted_tuples,
    write_tables,
)


def test_reload_does_not_shuffle_by_delivery_id_in_either_load(
    tight_spark, tmp_path, written, capsys
):
    csv_lines = [BALL_HEADER, as_line(ball(4))]
    line_rows = [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(csv_lines, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_matches=[match()],
        raw_deliveries=[ball(1)],
        delivery_lines=line_rows,
    )
    readings_df = warehouse_reload(tight_spark, data_dir).filter(
        f"relation = '{tables.BATTING_MART}'"
    )
    assert collect_sorted_tuples(readings_df, "reading", "total_runs") == [
        ("after", 4),
        ("before", 1),
        ("during", 1),
    ]

    old_fact_df, new_fact_df = (
        df for df in written.values() if "delivery_id" in df.columns
    )
    old_fact_df.explain()
    new_fact_df.explain()
    assert "hashpartitioning((delivery_id" not in capsys.readouterr().out


def test_reload_sorts_deliveries_and_assigns_keys_in_one_shuffle_per_load(
    tight_spark, tmp_path, written, capsys
):
    csv_lines = [BALL_HEADER, *(as_line(ball(4, match_id=n)) for n in range(20))]
    line_rows = [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(csv_lines, 1)
    ]
    deliveries = [ball(1, match_id=n) for n in range(30)]
    data_dir = write_tables(
        tmp_path,
        raw_matches=[match()],
        raw_deliveries=deliveries,
        delivery_lines=line_rows,
    )
    readings_df = warehouse_reload(tight_spark, data_dir).filter(
        f"relation = '{tables.BATTING_MART}'"
    )
    assert collect_sorted_tuples(readings_df, "reading", "total_runs") == [
        ("after", 80),
        ("before", 30),
        ("during", 30),
    ]

    for df in written.values():
        df.explain("formatted")
    plans = capsys.readouterr().out
    assert "MapInArrow" not in plans
    shuffles = re.findall(r"\) Exchange\nInput .*over_no#.*\nArguments: (\w+)", plans)
    assert shuffles == ["shufflepartitionidpassthrough"] * 2
