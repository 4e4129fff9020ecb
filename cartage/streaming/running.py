"""Helpers for starting streaming queries and replaying archived records.

Every ``start_*`` function takes a stream, a lake and a trigger interval ``every``, and returns the running query. With
an interval such as ``"10 seconds"``, the query runs until stopped; otherwise it processes the available data and ends.
Checkpoints are stored in the lake, so a restarted query resumes where it stopped.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartage.functions.utc import HOUR, period_number
from cartage.operators.frames import cached
from cartage.runtime import (
    SHUFFLE_PARTITIONS,
    get_parallelism,
    new_scratch_path,
    setting,
    get_shuffle_partitions,
)
from cartage.sources.lake import Lake, Table
from cartage.sources.storage import Storage
from cartage.sources.tables import stream_table

BatchHandler = Callable[[DataFrame, int], None]

_BLOCK = "block"
_MIN_STATE_PARTITIONS = 4


def start(
    rows: DataFrame,
    lake: Lake,
    table_name: str,
    batch_handler: BatchHandler,
    every: str | None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the query that writes to ``table_name``. ``batch_handler`` may receive a batch again after a crash.

    Every state store partition writes files in every batch. ``state_partitions`` prevents a small state from being
    spread over the thousands of shuffle partitions that the batch jobs need.
    """
    spark = rows.sparkSession
    writer = rows.writeStream.outputMode(output_mode).foreachBatch(batch_handler)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    shuffle_partitions = get_shuffle_partitions(spark)
    with setting(
        spark,
        SHUFFLE_PARTITIONS,
        min(shuffle_partitions, state_partitions or shuffle_partitions),
    ):
        return writer.option(
            "checkpointLocation", lake.progress_folder(table_name)
        ).start()


def get_window_state_partitions(spark: SparkSession) -> int:
    """Return the partition count for state keyed by window and zone. Events are pre-aggregated, so a few suffice."""
    return max(_MIN_STATE_PARTITIONS, math.isqrt(get_parallelism(spark)))


def upsert_into(table: Table, keys: list[str]) -> BatchHandler:
    """Return an upsert handler for update-mode streams. Rows hold cumulative totals, so retries are idempotent."""

    def upsert_batch(updates: DataFrame, _batch_id: int) -> None:
        with cached(updates):
            table.upsert(updates, keys)

    return upsert_batch


def read_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic archive in ``data_dir`` as a stream."""
    return stream_table(spark, data_dir, "gps_mensajes")


def replay(
    records: DataFrame,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    block_seconds: int = 3 * HOUR,
    every: str = "0 seconds",
    restart_after: int = 0,
) -> None:
    """Replay archived records through a streaming query in arrival order, one time block per batch.

    Use this for queries whose results depend on arrival timing. ``start_query`` takes the stream and ``every``. If
    ``restart_after`` is set, the query restarts after that many blocks. Empty input still creates the empty tables.
    """
    spark = records.sparkSession
    storage = Storage(spark)
    replay_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{replay_dir}/waiting"
    source_dir = f"{replay_dir}/arrived"
    records_with_block = records.withColumn(
        _BLOCK, period_number("recibido_en", block_seconds)
    )
    records_with_block.write.partitionBy(_BLOCK).parquet(staging_dir)
    blocks = sorted(
        int(name.removeprefix(f"{_BLOCK}="))
        for name in storage.names(staging_dir)
        if name.startswith(_BLOCK)
    )
    for run_blocks in (
        [blocks[:restart_after], blocks[restart_after:]] if restart_after else [blocks]
    ):
        query = start_query(
            spark.readStream.schema(records.schema).parquet(f"{source_dir}/*"), every
        )
        try:
            for block in run_blocks:
                storage.move(f"{staging_dir}/{_BLOCK}={block}", f"{source_dir}/{block}")
                _await_input(query)
        finally:
            query.stop()
    storage.discard(replay_dir)


def _await_input(query: StreamingQuery) -> None:
    """Wait twice for processing, as a trigger that listed files just before they arrived ends the first wait early."""
    query.processAllAvailable()
    query.processAllAvailable()
