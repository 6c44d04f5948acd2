"""Helpers for running Python functions in Spark tasks on batches of bounded size."""

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import starmart
from starmart.storage.files import FileSystemClient
from starmart.storage.scratch import get_checkpoint_dir

_ARCHIVE_NAME = "starmart-for-tasks.zip"
_DISTRIBUTION_LOCK = Lock()
_SLICE_BYTES = 6 * 1024 * 1024
_RESULT_BATCH_ROWS = 4096
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, whether or not it is installed there."""
    with _DISTRIBUTION_LOCK:
        if _ARCHIVE_NAME not in map(posixpath.basename, spark.sparkContext.listFiles):
            spark.sparkContext.addPyFile(_write_archive(spark))


def _write_archive(spark: SparkSession) -> str:
    package_dir = Path(starmart.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs_client = FileSystemClient(spark, get_checkpoint_dir(spark))
    path = fs_client.absolute(
        f"{fs_client.make_temporary_folder(get_checkpoint_dir(spark), 'library')}/{_ARCHIVE_NAME}"
    )
    fs_client.create(path, buffer.getvalue())
    return path


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, to reduce disk usage across staged steps."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str | StructType
) -> DataFrame:
    """Apply `func` with `mapInArrow`, splitting each batch with `slice_batch` to limit memory usage."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(
            chunk for batch in batches for chunk in slice_batch(batch)
        ),
        schema,
    )


def flat_map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each record batch and return the tuples it yields as a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for results in batched(func(batch), _RESULT_BATCH_ROWS):
                yield pa.record_batch(
                    [list(column) for column in zip(*results)], schema=arrow_schema
                )

    return map_batches(df, process_batches, schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's values and return the tuples it yields as a DataFrame. Rows are serialized with Arrow."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for values in zip(*(column.to_pylist() for column in batch.columns)):
            yield from func(*values)

    return flat_map_batches(df, process_batch, schema)


def slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of a batch, each with at most `_SLICE_BYTES` of string or binary data after its first row."""
    row_sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.binary(),
            pa.string(),
            pa.large_binary(),
            pa.large_string(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    _, starts = np.unique(np.cumsum(row_sizes) // _SLICE_BYTES, return_index=True)
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)
        release_unused_memory()


def release_unused_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise retain the peak memory of earlier jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
