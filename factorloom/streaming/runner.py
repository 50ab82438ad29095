"""Start streaming queries that apply micro-batches to tables with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from factorloom.sources.folders import Folder
from factorloom.sources.scratch import scratch_scope


def start_stream(
    stream_df: DataFrame,
    checkpoint_folder: Folder,
    process_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query from ``checkpoint_folder``. Without a ``trigger_interval``, it stops once caught up."""

    def on_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint_folder.path)
