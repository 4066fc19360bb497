"""Helper for starting checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bassin.session import by_default

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `write_batch`, which must be idempotent.

    The query resumes from the checkpoint location `progress`. `every` is the trigger interval, such as
    "1 minute"; if omitted, the query processes all available data and stops. Late rows must be counted, so state
    never expires and is kept off-heap in RocksDB, unless the session configures another state store provider.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", progress
    )
    with by_default(stream.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER):
        return writer.foreachBatch(write_batch).trigger(**trigger).start()
