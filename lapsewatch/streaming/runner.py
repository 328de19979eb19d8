"""Run a streaming query into a stored table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapsewatch.sources.stored import BatchLog
from lapsewatch.workspace import create_small_dataframe

# Trigger interval, such as "1 minute". If unset, streams process the available data and stop.
INTERVAL_SETTING = "spark.lapsewatch.streamInterval"
# Without a watermark, streaming state grows without bound, so keep it off-heap in RocksDB.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


def _start_query(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start the query with the RocksDB state store unless the session configures another.

    A query copies the session config on start, so the original config is restored immediately.
    """
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_stream(
    stream: DataFrame,
    log: BatchLog,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` for each micro-batch; it must commit to ``log`` under the batch number.

    The checkpoint is stored in the table's directory. A later call, including a restart after a
    failure, resumes with the uncommitted rows.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        batch_number = batch_id + 1
        if batch_number >= log.next_number():
            write_batch(batch_df, batch_number)
        else:
            # Replay of a committed batch. It must still be consumed to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()

    interval = log.spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(write_if_uncommitted)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{log.path}/_checkpoint")
        .trigger(**trigger)
    )
    query = _start_query(writer, stream.sparkSession)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if log.latest() is None:
        # Batch 0 is reserved for an empty commit that makes the table readable before data arrives.
        write_batch(
            create_small_dataframe(log.spark, [], stream.schema.toNullable().toDDL()), 0
        )
