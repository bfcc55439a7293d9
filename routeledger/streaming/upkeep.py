"""Exactly-once table updates for streaming queries.

Each micro-batch is first written to a journal under its batch ID. The affected days are then
recomputed from the journal and overwritten in the target table. Neither step reads its own output,
so replaying a batch after an interruption at any point is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from routeledger.plans.journal import Journal
from routeledger.plans.warehouse import Warehouse, with_month
from routeledger.sources.store import PartitionedTable


def make_daily_rebuild_handler(
    journal: Journal,
    table: PartitionedTable,
    aggregate: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Return a handler that journals a batch and rebuilds its days in `table` using `aggregate`."""
    table.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if affected_days := journal.append(batch_df, batch_id):
            table.replace(with_month(aggregate(journal.read_days(affected_days))))

    return process_batch


def run_stream(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    table: PartitionedTable | Journal,
    poll_seconds: int | None,
) -> None:
    """Run a table's stream from its checkpoint until caught up or, if polling, until stopped."""
    if poll_seconds:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.option(
        "checkpointLocation", warehouse.path(f"checkpoints/{table.name}")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
