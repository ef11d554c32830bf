"""Helpers that run streaming queries with the ``availableNow`` trigger and write to fault-tolerant sinks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tenderlake.storage.scratch import scratch_scope
from tenderlake.storage.upserts import UpsertTable

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def for_each_batch(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` on each new micro-batch. A batch is replayed if the run stopped before the call returned.

    A batch's scratch tables are deleted when it ends.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    _run_to_completion(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode("update").foreachBatch(
            process_in_scratch_scope
        ),
        folder,
    )


def append_to_table(
    stream_df: DataFrame, folder: str, compression: str = "zstd"
) -> DataFrame:
    """Append new rows exactly once to the table in ``folder``, and return that table."""
    spark = stream_df.sparkSession
    path = f"{folder}/table"
    _run_to_completion(
        spark,
        stream_df.writeStream.format("parquet").options(
            path=path, compression=compression
        ),
        folder,
    )
    return spark.read.schema(stream_df.schema).parquet(path)


def upsert_into_table(
    aggregated_df: DataFrame, folder: str, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert each micro-batch's updated aggregates into the table in ``folder``, and return that table."""

    def get_target_table(spark: SparkSession) -> UpsertTable:
        return UpsertTable(spark, f"{folder}/table", key_columns, aggregated_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        target = get_target_table(batch_df.sparkSession)
        if batch_id > target.last_batch():
            target.upsert(batch_df, batch_id)
        else:
            # The table already has this batch, but Spark commits its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    for_each_batch(aggregated_df, folder, upsert_batch)
    return get_target_table(aggregated_df.sparkSession).read()


def _run_to_completion(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    # State grows with the number of keys, so keep it on disk in RocksDB unless the session configures a provider.
    is_provider_configured = spark.conf.get(_STATE_PROVIDER_KEY, None) is not None
    if not is_provider_configured:
        spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        query = (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if not is_provider_configured:
            spark.conf.unset(_STATE_PROVIDER_KEY)
    try:
        query.awaitTermination()
    finally:
        query.stop()
