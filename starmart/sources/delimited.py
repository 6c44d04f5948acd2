"""Read comma-separated files without losing lines or fields.

Spark's CSV reader drops extra fields, which the shift repair needs, as well as tab-only lines.
Files are therefore read as plain text, in parallel splits, and parsed into a declared list of columns.

A file's `file_id` identifies its batch. It is parsed from a `file_id=7` directory, falling back to the
number or date that ends the file name: `matches_7.csv` is 7 and `matches_2024-05-01.csv` is 20240501.
A large file may be split across directories `part=0`, `part=1` and so on; only the first has the header.
"""

from collections.abc import Sequence
from functools import lru_cache
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.operators.relational import with_columns

_QUOTABLE_FIELD = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_READER_SETTINGS = ("spark.sql.files.", "fs.")
_NO_SPLIT_PACKING_CONFIG = {
    "spark.sql.files.openCostInBytes": "64g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def file_id_expr(path: str) -> str:
    """Return a SQL expression that extracts the file id from a path, or null if there is none."""
    id_from_dir = f"substring_index(substring_index({path}, '/file_id=', -1), '/', 1)"
    suffix_pattern = r"([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]+)(?:\.|\z)"
    id_from_name = f"nullif(replace(regexp_extract(substring_index({path}, '/', -1), r'{suffix_pattern}'), '-'), '')"
    return f"try_cast(if(contains({path}, '/file_id='), {id_from_dir}, {id_from_name}) AS bigint)"


def create_empty_staging_df(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Create an empty staging DataFrame with the given string columns."""
    return spark.range(0).selectExpr(
        *(f"string(NULL) AS {column}" for column in columns)
    )


def with_file_id(df: DataFrame) -> DataFrame:
    """Add a null `file_id` column if it is absent. A null id is treated as older than any file."""
    return df if "file_id" in df.columns else with_columns(df, file_id="bigint(NULL)")


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List each file's `path` and `file_id` without opening it. A `file_id=7` directory counts as one file."""
    paths = [
        unquote(uri)
        for uri in spark.read.text(location, recursiveFileLookup=True).inputFiles()
    ]
    part_files = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    logical_path_expr = "regexp_replace(path, '^(.*/file_id=[^/]*)/.*', '$1')"
    return with_columns(
        part_files, path=logical_path_expr, file_id=file_id_expr("path")
    ).distinct()


def read_lines(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Read the data lines of files as `file_id`, `file_path` and `line`.

    Skips each file's header line and any empty or space-only lines, and strips a trailing carriage return.
    """
    is_header = "opens_split AND split_start = 0 AND file_path NOT RLIKE '/part=0*[1-9][0-9]*/[^/]+$'"
    return (
        _read_splits(spark, location)
        .filter(f"NOT ({is_header})")
        .selectExpr(
            f"{file_id_expr('file_path')} AS file_id",
            "file_path",
            "if(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line",
        )
        .filter("trim(line) <> ''")
    )


def split_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split lines on commas into string columns by position, keeping `file_id` and adding `field_count`.

    Quotes are treated as literal characters. Extra fields remain in the last column with their commas,
    and empty or missing fields become null.
    """
    fields = lines.selectExpr(
        "file_id", "line", f"split(line, ',', {len(columns)}) AS fields"
    )
    return fields.selectExpr(
        *(
            f"nullif(get(fields, {index}), '') AS {column}"
            for index, column in enumerate(columns)
        ),
        "file_id",
        "octet_length(line) - octet_length(replace(line, ',')) + 1 AS field_count",
    )


def well_formed_expr(columns: Sequence[str]) -> str:
    """Return a SQL predicate matching a `line` with one field per column, each fully quoted or free of commas and quotes."""
    return rf"line RLIKE r'\A{_QUOTABLE_FIELD}(?:,{_QUOTABLE_FIELD}){{{len(columns) - 1}}}\z'"


def split_quoted_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse well-formed lines into unquoted string columns, keeping `file_id`. Empty fields become null."""

    def unquote_expr(field: str) -> str:
        unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
        return f"""nullif(if(startswith({field}, '"'), {unescaped}, {field}), '')"""

    fields = lines.selectExpr(
        "file_id", f"regexp_extract_all(line || ',', r'({_QUOTABLE_FIELD}),') AS fields"
    )
    column_exprs = (
        f"{unquote_expr(f'get(fields, {index})')} AS {column}"
        for index, column in enumerate(columns)
    )
    return fields.selectExpr(*column_exprs, "file_id")


def _read_splits(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Read lines with their `file_path`, `split_start` and an `opens_split` flag marking each split's first line.

    Each split is read as its own partition, so its first line is the partition's first row. This requires
    config that should not affect the caller's other scans, so the scan is created in an isolated session.
    """
    settings = {
        name: value
        for name, value in spark.conf.getAll.items()
        if name.startswith(_READER_SETTINGS)
    }
    reader = _create_isolated_session(
        spark, **{**settings, **_NO_SPLIT_PACKING_CONFIG}
    ).read
    view = f"lines_{uuid4().hex}"
    reader.text(location, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "value",
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33) AS opens_split",
    ).createGlobalTempView(view)
    lines = spark.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
    ).select("*")
    spark.catalog.dropGlobalTempView(view)
    return lines


@lru_cache(maxsize=8)
def _create_isolated_session(spark: SparkSession, **settings: str) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
