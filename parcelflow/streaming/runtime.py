"""Streaming table sources, and sinks with exactly-once semantics across restarts.

No job sets a watermark, because listing corrections can arrive months late. State therefore
grows with the number of keys and is stored on disk.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from parcelflow.operators.lookup import Lookup
from parcelflow.operators.records import latest
from parcelflow.settings import configured
from parcelflow.sources import storage
from parcelflow.sources.output import OutputFolder
from parcelflow.sources.snapshots import SnapshotTable
from parcelflow.sources.tables import SCHEMAS, read_all_columns, table_path

# Maximum number of input files per micro-batch. If unset, each run is a single batch.
FILES_PER_BATCH = "spark.parcelflow.filesPerBatch"

# Keep state off-heap in RocksDB, and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # The row count is only used in progress reports, and costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each state store would preallocate megabytes of disk, and a join has four per partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_query_start_lock = threading.Lock()

Transform = Callable[[DataFrame], DataFrame]


def read_stream(
    spark: SparkSession, folder: str, table: str, full_width: bool = False
) -> DataFrame:
    """Read a table as a stream with its standard columns, or all columns if `full_width` is set."""
    schema = (
        read_all_columns(spark, folder, table).schema if full_width else SCHEMAS[table]
    )
    # Files moved into the folder keep their modification time and must not be skipped as too old.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch := spark.conf.get(FILES_PER_BATCH, None):
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Using a glob pattern lets the path refer to either a single file or a folder.
    return reader.parquet(table_path(storage.escape_glob(folder), f"{{{table}}}"))


def run_until_caught_up(
    output: OutputFolder, writers: Mapping[str, DataStreamWriter]
) -> None:
    """Run the named queries concurrently until they have processed all available input."""
    with ExitStack() as stack:
        queries = []
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{output.path}/checkpoints/{name}"
            )
            with _query_start_lock, configured(output.spark, _ROCKSDB_STATE_CONFIG):
                queries.append(checkpointed_writer.trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


def append_streams(
    output: OutputFolder, streams: Mapping[str, DataFrame], *split_by: str
) -> list[DataFrame]:
    """Append each stream to its named table using Spark's file sink, and return the tables."""
    run_until_caught_up(
        output,
        {
            table: stream_df.writeStream.format("parquet")
            .partitionBy(*split_by)
            .option("path", output.table_path(table))
            for table, stream_df in streams.items()
        },
    )
    return [
        read_if_exists(output.spark, output.table_path(table), stream_df.schema)
        for table, stream_df in streams.items()
    ]


def route_stream(
    output: OutputFolder,
    name: str,
    stream_df: DataFrame,
    routes: Mapping[str, Transform],
    stateful: bool = False,
    split_by: Mapping[str, Sequence[str]] | None = None,
) -> list[DataFrame]:
    """Apply each route's transform, append the result to its table, and return the tables.

    Writes are idempotent: each batch has its own partition in each table, overwritten on replay.
    Batches of a `stateful` stream are cached so that state is updated only once. Stateless batches
    are cheaper to re-read for each route.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if stateful:
            batch_df.persist()
        try:
            for table, transform in routes.items():
                path = f"{output.table_path(table)}/batch={batch_id}"
                partition_columns = (split_by or {}).get(table, ())
                transform(batch_df).write.mode("overwrite").partitionBy(
                    *partition_columns
                ).parquet(path)
        finally:
            batch_df.unpersist()

    run_until_caught_up(output, {name: stream_df.writeStream.foreachBatch(write_batch)})
    return [
        read_if_exists(
            output.spark, output.table_path(table), transform(stream_df).schema
        )
        for table, transform in routes.items()
    ]


def reduce_stream_by_key(
    output: OutputFolder,
    name: str,
    stream_df: DataFrame,
    key: str,
    aggregate: Transform,
    on_change: Callable[[DataFrame, DataFrame, int], None] | None = None,
) -> DataFrame:
    """Run `aggregate` as a stateful aggregation by `key`, and return the latest row for each key.

    Each batch writes its updated rows to its own partition under `name`, overwritten on replay.
    `on_change` is then called with the old rows for the updated keys, their new rows and the batch
    ID. It may be called again for the same batch after a restart.
    """
    spark = output.spark
    path = f"{output.path}/{name}"
    aggregated_df = aggregate(stream_df)

    def read_updates(folder: str) -> DataFrame:
        return spark.read.schema(aggregated_df.schema).parquet(
            storage.escape_glob(folder)
        )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return latest(df, [key], ["batch"]).drop("batch")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_path, batch_path, next_path = (
            f"{path}/batch={batch_id + offset}" for offset in (-1, 0, 1)
        )
        if storage.exists(spark, next_path) or storage.exists(spark, previous_path) != (
            batch_id > 0
        ):
            raise RuntimeError(
                f"{name} and its checkpoint are out of step at batch {batch_id}"
            )
        batch_df.sortWithinPartitions(key).write.mode("overwrite").parquet(batch_path)
        if on_change:
            with storage.scratch_scope():
                new_df = read_updates(batch_path)
                history_df = read_updates(path).where(col("batch") < batch_id)
                on_change(
                    get_latest_records(
                        _filter_to_matching_keys(history_df, new_df, key)
                    ),
                    new_df,
                    batch_id,
                )

    run_until_caught_up(
        output,
        {
            name: aggregated_df.writeStream.outputMode("update").foreachBatch(
                write_batch
            )
        },
    )
    if not storage.exists(spark, path):
        return spark.createDataFrame([], aggregated_df.schema)
    return get_latest_records(read_updates(path))


def _filter_to_matching_keys(
    stored_df: DataFrame, updates_df: DataFrame, key: str
) -> DataFrame:
    """Semi-join `stored_df` to the keys in `updates_df`, skipping files outside their range."""
    key_lookup = Lookup.of(
        updates_df.select(key), least=F.min(key), greatest=F.max(key)
    )
    min_key, max_key = (
        lit(key_lookup.staged.figures[bound]) for bound in ("least", "greatest")
    )
    return key_lookup.join_unskewed(
        stored_df.where(col(key).between(min_key, max_key)), [key], "left_semi"
    )


def publish_aggregate(
    output: OutputFolder, name: str, aggregated_df: DataFrame
) -> DataFrame:
    """Publish a full snapshot of a streaming aggregate after each batch, and return the latest."""
    table = SnapshotTable(output.spark, f"{output.path}/{name}")
    writer = aggregated_df.writeStream.outputMode("complete")
    run_until_caught_up(
        output, {name: writer.foreachBatch(lambda batch_df, _: table.publish(batch_df))}
    )
    return (
        table.read()
        if table.exists()
        else output.spark.createDataFrame([], aggregated_df.schema)
    )
