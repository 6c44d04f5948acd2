"""Tests for bronze file ingestion. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from starmart.bronze import loads
from starmart.sources.delimited import list_files, read_lines
from starmart.sources.replay import restore_files
from tests.rows import source, collect_sorted_tuples, write_file

FILE_KIND = loads.SourceFileSpec("things", ("a", "b", "c"), "bronze.things")


@pytest.mark.parametrize("split_bytes", ["64", "1m"])
def test_read_lines_skips_only_headers_regardless_of_partitioning(
    spark, tmp_path, split_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.files.maxPartitionNum", "2")
    for file_id in range(1, 6):
        write_file(
            tmp_path / f"day_{file_id}.csv", "same line", ["same line"] * 7 * file_id
        )
    assert collect_sorted_tuples(
        read_lines(session, str(tmp_path)).groupBy("file_id").count()
    ) == [(n, 7 * n) for n in range(1, 6)]


def test_file_id_is_parsed_from_directory_or_filename(spark, tmp_path):
    for relative_path in (
        "2024/matches_007.csv",
        "file_id=-3/part-00001.txt",
        "a b/v2_drop-12.csv.bak",
        "plain.csv",
    ):
        write_file(tmp_path / relative_path, "header", [])
    assert collect_sorted_tuples(list_files(spark, str(tmp_path)), "file_id") == [
        (None,),
        (-3,),
        (7,),
        (12,),
    ]


def test_restored_part_files_concatenate_to_original_file(tight_spark):
    texts = ["header", *(f"line {n}, é\r" if n % 3 else "" for n in range(20))]
    lines = [
        {"file_id": 4, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]
    part_files = sorted(
        Path(restore_files(source(tight_spark, "match_lines", lines[::-1]))).glob(
            "file_id=4/*/part-*"
        )
    )
    assert len(part_files) == 3
    assert b"".join(part.read_bytes() for part in part_files).decode() == "".join(
        f"{text}\n" for text in texts
    )
