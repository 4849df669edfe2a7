"""Write a stream to an incremental table with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.errors import TableNotFound
from starmart.incremental.base import INITIAL_LOAD, IncrementalTable
from starmart.sources.files import Folder
from starmart.sources.inputs import create_empty_df
from starmart.sources.scratch import scratch_scope
from starmart.sources.tables import MicroBatch


def start_stream(
    stream_df: DataFrame,
    table: IncrementalTable,
    target_path: str,
    trigger_interval: str | None = None,
    keep_versions: int = 3,
    max_folders: int = 32,
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch to the table stored under ``target_path``.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped; otherwise it processes all
    available data and terminates. On restart, Spark replays the unfinished micro-batch with the same batch ID, which
    lets the table detect the replay. The checkpoint is also stored under ``target_path`` so it stays in sync with the
    table. Batch identifiers include the query ID to avoid collisions with scheduled batches or earlier streams.

    After each batch, small files are compacted until no partition has more than ``max_folders`` folders, and data that
    this process wrote before the last ``keep_versions`` versions is vacuumed.
    """
    checkpoint_dir = Folder(stream_df.sparkSession, f"{target_path}/_progress")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            table.apply(
                MicroBatch(checkpoint_dir.read_json("metadata")["id"], batch_id),
                batch_df,
            )
        table.maintain(keep_versions, max_folders)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir.path).start()


def run_available_now(
    stream_df: DataFrame, table: IncrementalTable, target_path: str
) -> DataFrame:
    """Process all data that has arrived since the last call, then stop and return the table's rows."""
    start_stream(stream_df, table, target_path).awaitTermination()
    try:
        return table.read()
    except TableNotFound:
        # No data has arrived yet, so initialize an empty table.
        table.apply(
            INITIAL_LOAD, create_empty_df(stream_df.sparkSession, stream_df.schema)
        )
        return table.read()
