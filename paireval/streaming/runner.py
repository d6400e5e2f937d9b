"""Streaming query runner, with shared sink and input helpers."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paireval.operators.basics import project
from paireval.session import is_local
from paireval.sources.keyed_table import KeyedTable

# State grows with the number of keys, so keep it on disk in RocksDB with changelog checkpointing.
# Row count tracking is disabled because it costs a lookup on every write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Queries read the session config on startup, so only one job may start its queries at a time.
_QUERY_START_LOCK = threading.Lock()


def run_streams(
    spark: SparkSession,
    output_dir: str,
    trigger_interval: str | None,
    /,
    **writers: DataStreamWriter,
) -> None:
    """Run queries concurrently until the input is processed or, given an interval, one fails."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    default_conf = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is too many locally.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with ExitStack() as cleanup:
        queries = []
        with _QUERY_START_LOCK, _use_default_conf(spark, default_conf):
            for name, writer in writers.items():
                checkpoint_dir = f"{output_dir}/progress/{name}"
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
                )
                cleanup.callback(queries[-1].stop)
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(timeout=1)
            ]


def build_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table with exactly-once semantics."""
    return df.writeStream.format("parquet").option("path", path)


def versioned_table(
    df: DataFrame, path: str, keys: Sequence[str], partitioning: Mapping[str, str]
) -> KeyedTable:
    """Return a keyed table with the schema of ``df``, where upserts keep the latest ``batch_id``."""
    schema = project(df, "*", batch_id="0L").schema
    return KeyedTable(df.sparkSession, path, schema, keys, ["batch_id"], partitioning)


def build_update_writer(
    df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build an update-mode writer that passes each micro-batch to ``process_batch``.

    Rows are tagged with their ``batch_id``. Delivery is at least once, so batches may be replayed.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(project(batch_df, "*", batch_id=f"{batch_id}L"))

    return df.writeStream.outputMode("update").foreachBatch(write_batch)


def deduplicate_locally(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle or state.

    This removes most duplicates ahead of a stateful operator. Unlike aggregations, those operators
    have no map-side combine, so a heavily duplicated row would otherwise overload a single task.
    """
    return df.mapInArrow(partial(_deduplicate_batches, list(keys)), df.schema)


def _deduplicate_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(
            batch.select(keys).append_column("row", np.arange(len(batch)))
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_indices["row_min"].combine_chunks())


@contextmanager
def _use_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys; a query keeps the config it starts with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
