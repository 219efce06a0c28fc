"""Helpers for starting streaming queries with an available-now or processing-time trigger."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pitchside.operators.cleaning import select_required_columns
from pitchside.sources.store import Store, Transaction


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that triggers at ``interval``, e.g. ``"10 minutes"``.

    Without an interval, the query processes all available input and stops. Reusing the
    checkpoint of an earlier query resumes from where that query stopped.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", str(checkpoint)).trigger(**trigger).start()
    )


def start_update_stream(
    pulls_df: DataFrame,
    store: Store,
    update_fn: Callable[[Transaction, DataFrame], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch of pulled rows to the store in one transaction.

    Spark replays uncommitted micro-batches, so ``update_fn`` must be idempotent.
    """

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with replace(store, spark=batch_df.sparkSession).transaction() as transaction:
            update_fn(transaction, batch_df)

    store.create_if_missing()
    # foreachBatch receives every column of the stream, so prune the unused ones up front.
    pruned_df = select_required_columns(pulls_df, per_pull=True)
    return start(pruned_df.writeStream.foreachBatch(apply_batch), checkpoint, interval)
