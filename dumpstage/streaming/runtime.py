"""Helpers for starting streaming queries and replaying stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dumpstage.session import session_defaults
from dumpstage.sources.tables import read_table
from dumpstage.storage.keyed import KeyedTable
from dumpstage.storage.paths import verbatim
from dumpstage.storage.published import PublishedTable

N_BATCHES = 3
MAX_FILES_PER_CORE = 8

# Use RocksDB: without a watermark, state would outgrow Spark's default on-heap state store.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def replay_as_stream(
    spark: SparkSession, data_dir: str, table_name: str, staging_dir: str
) -> DataFrame:
    """Stream an input table in ``N_BATCHES`` micro-batches, or more if they would be too large.

    The file source reads whole files, so a table with too few files is first repartitioned
    into ``staging_dir``.
    """
    source_df = read_table(spark, data_dir, table_name)
    source_path = f"{data_dir}/{table_name}.parquet"
    n_files = len(source_df.inputFiles())
    if n_files < N_BATCHES:
        staged_table = PublishedTable(spark, f"{staging_dir}/arrivals")
        if staged_table.location() is None:
            staged_table.replace(
                source_df.repartition(
                    N_BATCHES * max(source_df.rdd.getNumPartitions(), 1)
                )
            )
        source_path = verbatim(staged_table.location())
        n_files = len(staged_table.read().inputFiles())
    n_cores = spark.sparkContext.defaultParallelism
    files_per_trigger = min(
        math.ceil(n_files / N_BATCHES), MAX_FILES_PER_CORE * n_cores
    )
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
    return reader.schema(source_df.schema).parquet(source_path)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or ``availableNow`` if no interval is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    has_custom_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None
    with session_defaults(spark, {} if has_custom_provider else _ROCKSDB_STATE_CONF):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def make_idempotent_writer(
    stream_df: DataFrame,
    get_commit_markers: Callable[[], Mapping[str, int]],
    write_batch: Callable[[DataFrame, Mapping[str, int]], object],
) -> DataStreamWriter:
    """Return a writer that skips an already committed micro-batch replayed after a restart.

    ``write_batch`` must commit the marker it receives atomically with the batch's rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        marker_key = f"stream {query_id}"
        if get_commit_markers().get(marker_key, -1) < batch_id:
            write_batch(batch_df, {marker_key: batch_id})
        else:
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(process_batch)


def make_upsert_writer(
    table: KeyedTable, stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Return a writer that transforms each micro-batch and upserts it into a table exactly once."""
    return make_idempotent_writer(
        stream_df, table.marks, lambda df, marker: table.merge(transform(df), marker)
    )
