"""Write streams to the warehouse with exactly-once semantics.

Events are accepted no matter how late they arrive, so a watermark could never evict state. State is
therefore kept in warehouse tables, where each micro-batch reads only the part that it affects, rather
than in Spark's state store, where it would grow without bound.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from starmart.schema import FEED_SCHEMA
from starmart.session import MAX_BATCH_FILES
from starmart.silver.deliveries import clean_deliveries
from starmart.storage.files import FileSystemClient
from starmart.storage.scratch import scratch_scope
from starmart.storage.warehouse import Warehouse

BatchHandler = Callable[[Warehouse, DataFrame], None]

# By default, the file source ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def create_landing_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts landing files of any age and limits the files per micro-batch."""
    return spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=MAX_BATCH_FILES.get(spark)
    )


def read_feed(spark: SparkSession, landing: str) -> DataFrame:
    """Read and clean the live ball feed as a stream of Parquet files from the landing directory."""
    return clean_deliveries(
        create_landing_reader(spark).schema(FEED_SCHEMA).parquet(landing)
    )


def start_stream(
    warehouse: Warehouse,
    name: str,
    source_df: DataFrame,
    batch_handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Start or resume the stream `name`, calling `batch_handler` with a transaction and each micro-batch.

    A batch's changes and its ID are committed atomically, so a committed batch that Spark replays
    after a restart is skipped. The stream stops once it has processed all available data, unless
    `every` sets a trigger interval such as "10 seconds".
    """
    last_batch_key = f"last batch of {name}"
    checkpoint_dir = f"{warehouse.root}/_streams/{name}"
    if warehouse.note(last_batch_key) is not None and not FileSystemClient(
        warehouse.spark, checkpoint_dir
    ).exists(checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so new batches could not be told from applied ones"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark), warehouse.atomic() as transaction:
            if batch_id > transaction.note(last_batch_key, -1):
                batch_handler(transaction, batch_df)
                transaction.set_note(last_batch_key, batch_id)

    writer = source_df.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
