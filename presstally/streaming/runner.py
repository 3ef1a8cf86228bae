"""Helpers for running streaming queries that maintain tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from presstally.sinks.outputs import Outputs
from presstally.storage import cached, make_folder

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Keep unbounded state on disk in RocksDB. Changelog checkpointing uploads only each micro-batch's
# changes, and disabling row count tracking avoids a second lookup per key.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(NamedTuple):
    """Active streaming `queries` and a function that reads the current contents of their table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate, then read the table. If one fails, all are stopped."""
        try:
            running = list(self.queries)
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


def start(
    stream_df: DataFrame,
    name: str,
    outputs: Outputs,
    handle_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query that runs every `trigger_interval`, or `availableNow` if unset."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{outputs.state_path(name)}/checkpoint")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Apply `LARGE_STATE_CONFIG` to queries started in this context, except for keys already set."""
    missing_config = {
        key: value
        for key, value in LARGE_STATE_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_config:
            spark.conf.unset(key)


@contextmanager
def consumed(summary: DataFrame) -> Iterator[DataFrame]:
    """Cache and fully evaluate the `summary` of a micro-batch.

    Spark commits a stateful query's state only when the batch is fully consumed. This is required
    even for a replayed batch whose rows are already in the table.
    """
    with cached(summary):
        summary.count()
        yield summary


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires `update` mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if it has been seen only in the current batch.
    """
    # In a streaming query this is the batch timestamp, which stays the same on replay.
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        .filter("first_seen = last_seen")
        .select(*stream_df.columns)
    )


class BatchTable:
    """A table partitioned by `batch_id`, so a replayed batch idempotently overwrites its own rows."""

    def __init__(self, outputs: Outputs, name: str, schema: StructType):
        self.outputs, self.name = outputs, name
        self.schema = StructType([*schema.fields, StructField("batch_id", LongType())])
        make_folder(outputs.spark, outputs.table_path(name))
        outputs.register_table(name, self.schema, ["batch_id"])

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch_id={batch_id:d}"
        batch_df.write.mode("overwrite").parquet(
            f"{self.outputs.table_path(self.name)}/{partition}"
        )
        table = self.outputs.table_name(self.name)
        self.outputs.spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({partition})"
        )

    def read(self) -> DataFrame:
        return self.outputs.read_table(self.name, self.schema)
