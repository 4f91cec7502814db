"""Helpers for running streaming queries, and their shared sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from salesmill.sources.lake import Lake

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop. Raise if the query fails."""
    writer.trigger(availableNow=True).start().awaitTermination()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for streams started in this block, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def for_each_batch(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Pass each micro-batch and its ID to ``process_batch``.

    The callback must be idempotent, because the last batch may be replayed after a restart.
    """
    return (
        _create_checkpointed_writer(stream_df, lake, name)
        .outputMode(mode)
        .foreachBatch(process_batch)
    )


def make_batch_name(lake: Lake, name: str, batch_id: int) -> str:
    """Return a batch name for the running stream ``name``, stable across replays and unique to its checkpoint."""
    return (
        f"{name}-{lake.record(f'checkpoints/{name}/metadata').read()['id']}-{batch_id}"
    )


def append_to_table(stream_df: DataFrame, lake: Lake, name: str) -> DataStreamWriter:
    """Append to the table ``name`` using Spark's file sink, whose metadata log gives exactly-once semantics."""
    return (
        _create_checkpointed_writer(stream_df, lake, name)
        .format("parquet")
        .option("path", lake.path(name))
    )


def overwrite_table_each_batch(
    totals_df: DataFrame, lake: Lake, name: str
) -> DataStreamWriter:
    """Overwrite the table ``name`` with all running totals after each micro-batch.

    Intended for aggregates whose size is bounded by the number of calendar periods.
    """
    table = lake.table(name, totals_df.schema)
    return for_each_batch(
        totals_df,
        lake,
        name,
        lambda batch_df, _: table.replace(batch_df),
        mode="complete",
    )


def _create_checkpointed_writer(
    stream_df: DataFrame, lake: Lake, name: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", lake.path(f"checkpoints/{name}")
    )
