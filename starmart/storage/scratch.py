"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.files import FileSystemClient

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage, deleted when its `scratch_scope` or the application exits."""
    if scope_dir := _SCOPE.get():
        return FileSystemClient(spark, scope_dir).make_unique_folder(scope_dir, prefix)
    checkpoint_dir = get_checkpoint_dir(spark)
    return FileSystemClient(spark, checkpoint_dir).make_temporary_folder(
        checkpoint_dir, prefix
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in this context on exit, so that long-running jobs do not accumulate scratch files."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with FileSystemClient(spark, checkpoint_dir).short_lived_folder(
        checkpoint_dir, "scope"
    ) as scope_dir:
        token = _SCOPE.set(scope_dir)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def stage(df: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Materialize a DataFrame as scratch Parquet files to truncate its lineage.

    Unlike `checkpoint()`, this gives downstream plans column pruning and accurate size statistics,
    which also keeps size estimates from compounding in iterative joins. Very wide rows need a
    small `row_group_bytes`, because a reader buffers thousands of rows from a row group at once.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
