"""Streaming table sinks with exactly-once semantics across restarts.

Each checkpoint is stored inside its table's directory, because neither is valid without the other.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokeflow.sources.tables import output_root

POLL_INTERVAL = "1 minute"


def resolve_stream_root(
    spark: SparkSession, output_dir: str | None, keep_running: bool
) -> str:
    """Return the root directory for a stream's tables. Long-running streams cannot use a scratch directory."""
    if keep_running and not output_dir:
        raise ValueError(
            "a stream that keeps running needs an output_dir, or its tables would go when it stops"
        )
    return output_root(spark, output_dir)


def _start_query(
    writer: DataStreamWriter, table_path: str, keep_running: bool
) -> StreamingQuery:
    trigger = (
        {"processingTime": POLL_INTERVAL} if keep_running else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{table_path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_stream(
    df: DataFrame, table_path: str, keep_running: bool = False
) -> StreamingQuery:
    """Append the available data to a Parquet directory and stop, or trigger every minute with ``keep_running``."""
    return _start_query(
        df.writeStream.format("parquet").option("path", table_path),
        table_path,
        keep_running,
    )


def upsert_stream(
    df: DataFrame,
    upsert_batch: Callable[[DataFrame, str], None],
    table_path: str,
    keep_running: bool = False,
) -> StreamingQuery:
    """Call ``upsert_batch`` on each micro-batch with a label that is stable across replays.

    The target tables are the only state, so no watermark is needed and late data is never dropped.
    The cost of a batch depends only on the data it changes.
    """
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: upsert_batch(batch_df, f"batch_{batch_id}")
    )
    return _start_query(writer, table_path, keep_running)
