"""Run streaming queries into a warehouse with exactly-once semantics.

Spark's checkpoint guarantees that each micro-batch is delivered at least once, always with the same
rows. The sinks here are idempotent, and all writes from a batch are published in a single release.
A stream can therefore be stopped at any point and resumed by running it again.
"""

import threading
import uuid
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators.columns import create_empty_df
from wardbook.session import setting
from wardbook.sources.tables import parquet_path
from wardbook.storage import files
from wardbook.storage.scratch import cached
from wardbook.storage.warehouse import Warehouse

PARTS_PER_MERGE = 16

# The streams keep state for every revision, which is too large for the executor heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Batch size, trigger and partitioning options for a streaming query.

    Without a trigger ``interval`` such as ``"1 minute"``, the query processes all available files and stops.
    ``partitions`` is the number of state store partitions and defaults to one per core.
    It is fixed on the first run, so size it for the feed's expected growth.
    """

    files_per_batch: int = 200
    interval: str | None = None
    partitions: int | None = None

    def partitions_on(self, spark: SparkSession) -> int:
        return self.partitions or spark.sparkContext.defaultParallelism


def read_parquet_stream(
    spark: SparkSession, data_dir: str, table: str, schema: str, pace: Pace
) -> DataFrame:
    """Read the Parquet files arriving in ``<table>.parquet`` as a stream with an explicit schema."""
    path = parquet_path(data_dir, table)
    if files.is_file(spark, path):
        # The file source expects a directory or glob pattern, so pass a single file as a glob.
        path = parquet_path(data_dir, f"{{{table}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", pace.files_per_batch)
        .parquet(path)
    )


def run_stream(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    pace: Pace,
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows and batch ID, then publish its writes.

    The checkpoint path is recorded in the release. A full rebuild starts a fresh release, so the stream
    also restarts from the beginning instead of skipping input whose output no longer exists.
    """
    checkpoints = warehouse.notes.setdefault("checkpoints", {})
    checkpoint_path = checkpoints.get(name, f"_checkpoints/{name}-{uuid.uuid4().hex}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force full evaluation: state is committed only for partitions that are read, and a sink's plan may skip some.
            batch_df.write.format("noop").mode("append").save()
            write_batch(batch_df, batch_id)
        checkpoints[name] = checkpoint_path
        warehouse.publish()

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A streaming query copies the session config when it starts.
    config_overrides = {
        **STATE_STORE_CONFIG,
        "spark.sql.shuffle.partitions": str(pace.partitions_on(warehouse.spark)),
    }
    with _STREAM_START_LOCK, ExitStack() as stack:
        for key, value in config_overrides.items():
            stack.enter_context(setting(warehouse.spark, key, value))
        query = writer.start(
            checkpointLocation=files.join(warehouse.root, checkpoint_path)
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if name not in checkpoints:
        write_batch(create_empty_df(warehouse.spark, rows.schema), 0)
        warehouse.publish()


def append_batch(
    warehouse: Warehouse, table: str, rows: DataFrame, batch_id: int
) -> DataFrame:
    """Write a batch to a table part named by its batch ID and return the written rows. A replay overwrites the part.

    Earlier parts are compacted in tiers, so the part count grows logarithmically with the number of batches.
    """
    tier_span = 1
    while batch_id and batch_id % (tier_span * PARTS_PER_MERGE) == 0:
        tier_span *= PARTS_PER_MERGE
    existing_parts = warehouse.folders(table) if table in warehouse else {}
    parts_to_compact = [
        part for part in existing_parts if batch_id - tier_span <= int(part) < batch_id
    ]
    if len(parts_to_compact) > 1:
        warehouse.put_part(
            table,
            str(batch_id - tier_span),
            warehouse.read(table, parts_to_compact),
            replacing=parts_to_compact,
        )
    return warehouse.put_part(table, str(batch_id), rows)
