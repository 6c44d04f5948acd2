"""Restore files from tables of archived lines, and replay files and recorded feeds in batches."""

import math
import posixpath
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.relational import aggregate_by, skew_join
from starmart.session import MAX_GROUP_ROWS
from starmart.storage.files import FileSystemClient
from starmart.storage.scratch import create_scratch_dir


def restore_files(lines: DataFrame) -> str:
    """Write archived lines back to text files, one `file_id=N` directory per file, and return the output path.

    Large files are split into consecutive parts, so that no single task has to write the whole file.
    """
    spark = lines.sparkSession
    restored_dir = f"{create_scratch_dir(spark, 'files')}/restored"
    first_lines = aggregate_by(lines, ["file_id"], first_line="min(line_no)")
    part_expr = f"(line_no - first_line) DIV {MAX_GROUP_ROWS.get(spark)} AS part"
    (
        skew_join(lines, first_lines, ["file_id"])
        .selectExpr("file_id", part_expr, "line_no", "line_text")
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file_id", "part")
        .text(restored_dir, lineSep="\n")
    )
    return restored_dir


def replay_files(lines: DataFrame, drops: int) -> Iterator[str]:
    """Replay whole archived files in `drops` evenly sized batches, yielding the landing directory after each."""
    return _land_in_drops(lines.sparkSession, restore_files(lines), drops)


def replay_feed(events: DataFrame, drops: int) -> Iterator[str]:
    """Replay a feed as Parquet files in recorded order, yielding the landing directory after each batch."""
    restored_dir = f"{create_scratch_dir(events.sparkSession, 'feed')}/restored"
    events.write.option("maxRecordsPerFile", math.ceil(events.count() / drops)).parquet(
        restored_dir
    )
    return _land_in_drops(events.sparkSession, restored_dir, drops)


def _land_in_drops(spark: SparkSession, restored_dir: str, drops: int) -> Iterator[str]:
    fs = FileSystemClient(spark, restored_dir)
    landing_dir = create_scratch_dir(spark, "landing")
    pending_paths = fs.children(restored_dir)
    for start, end in pairwise(
        math.ceil(len(pending_paths) * batch / drops) for batch in range(drops + 1)
    ):
        for path in pending_paths[start:end]:
            fs.move(path, f"{landing_dir}/{posixpath.basename(path)}")
        yield landing_dir
