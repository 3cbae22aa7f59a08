"""Write streams to versioned tables with exactly-once semantics.

After a restart, Spark replays the unfinished micro-batch with the same batch ID. Writes are idempotent: each
table records the last batch ID in the same commit as that batch's rows and skips the replay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hourcast.runtime import cached, create_literal_df
from hourcast.sources.tables import stream_table
from hourcast.sources.versioned import VersionedTable
from hourcast.sources.workspace import Workspace

BatchHandler = Callable[[DataFrame, int], None]


def source(workspace: Workspace, tables: str, name: str) -> DataFrame:
    """Read an input table as a stream with the configured number of files per micro-batch."""
    return stream_table(
        workspace.spark, tables, name, workspace.settings.files_per_batch
    )


def run(
    workspace: Workspace,
    stream: DataFrame,
    handler: BatchHandler,
    target_table: VersionedTable,
    stateful: bool = False,
) -> DataFrame:
    """Call `handler` on each micro-batch until all available data is processed, or indefinitely if a trigger is set.

    Returns the rows of `target_table`, which `handler` writes. If no data has ever arrived, one empty batch
    initializes the table. A `stateful` stream is an aggregation whose batches contain only the updated rows.
    """

    def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state while computing the batch, so even a replayed batch must be materialized.
        with cached(batch_df):
            batch_df.count()
            handler(batch_df, batch_id)

    trigger_seconds = workspace.settings.trigger_seconds
    trigger = (
        {"processingTime": f"{trigger_seconds} seconds"}
        if trigger_seconds
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update" if stateful else "append")
        .option(
            "checkpointLocation",
            workspace.stream_checkpoint(target_table.path.rpartition("/")[2]),
        )
        .trigger(**trigger)
        .foreachBatch(materialize_and_handle if stateful else handler)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target_table.exists():
        handler(create_literal_df(workspace.spark, [], stream.schema.toDDL()), -1)
    return target_table.read()


def filter_unseen_rows(
    df: DataFrame, seen_table: VersionedTable, key: str
) -> DataFrame:
    """Return the rows whose `key` is not in `seen_table`.

    `seen_table` must be partitioned by a time value that all duplicates of a row share. Unlike Spark's stateful
    deduplication, this handles arbitrarily late duplicates without a watermark or unbounded state: each batch
    reads only the keys in the affected partitions.
    """
    if not seen_table.exists():
        return df
    return df.join(seen_table.read(seen_table.partitions_of(df)), key, "left_anti")
