"""Spark session setup, library settings, and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A size limit that can be tuned through the Spark configuration without affecting results."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size at which a lookup table is broadcast.
BROADCAST_BYTES = Setting("spark.starmart.broadcastBytes", 64 * 1024 * 1024)
# Maximum rows of one group assigned to a single task, for window functions and file layout.
MAX_GROUP_ROWS = Setting("spark.starmart.groupRows", 500_000)
# Maximum loads per table before the most recent ones are compacted into one.
MAX_TABLE_LOADS = Setting("spark.starmart.tableLoads", 12)
# Maximum landed files per streaming micro-batch. A backlog is processed over several batches.
MAX_BATCH_FILES = Setting("spark.starmart.batchFiles", 256)

_RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ball logs compress 20x, so even a small file benefits from several tasks. Splits much smaller than a row
    # group would mostly be empty, and range partitioning samples such skewed input twice.
    "spark.sql.files.openCostInBytes": "1m",
    # The JVM does not JIT-compile larger methods; Spark's fallback is faster than interpreting them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load runs many short queries: cache and share their generated code, and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description on every AQE update, even if it is never read.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**_RECOMMENDED_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Results are returned in input order. If an action fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
