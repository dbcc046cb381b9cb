"""Exactly-once streaming sink for a store."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortwise.errors import ConcurrentRunError
from cohortwise.storage.store import Run, Store

log = logging.getLogger(__name__)

MAX_COMMIT_ATTEMPTS = 5


def start_stream(
    stream_df: DataFrame,
    store: Store,
    feed_name: str,
    process_batch: Callable[[Run, DataFrame], object],
    *,
    output_mode: str = "append",
    every: str | None = None,
    wait_for_turn: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch inside a store transaction.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is not applied twice.
    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query stops once it has caught up.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        wait_for_turn()
        if not store.apply_once(
            feed_name, batch_id, lambda run: process_batch(run, batch_df)
        ):
            log.info(
                "Batch %d of %s was committed before the restart", batch_id, feed_name
            )
            # Force evaluation: an aggregation only saves its state when consumed, and the next batch needs that state.
            batch_df.write.format("noop").mode("append").save()

    def commit_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        for _ in range(MAX_COMMIT_ATTEMPTS - 1):
            try:
                return commit_batch(batch_df, batch_id)
            except ConcurrentRunError:
                log.warning(
                    "Another run committed first; applying batch %d of %s again",
                    batch_id,
                    feed_name,
                )
        return commit_batch(batch_df, batch_id)

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/streams/{feed_name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(commit_with_retries)
        .start()
    )
