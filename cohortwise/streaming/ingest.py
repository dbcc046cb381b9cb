"""Automatic ingestion of batch files as they arrive in the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwise.operators.sizing import as_lookup
from cohortwise.plans.history import ingest_files
from cohortwise.plans.incremental import refresh_models
from cohortwise.plans.pause import wait_while_paused
from cohortwise.sources.batches import BATCH_SUFFIX
from cohortwise.sources.text_files import unpack_lines, watch_files
from cohortwise.storage.scratch import staged
from cohortwise.storage.store import Run, Store
from cohortwise.streaming.sink import start_stream

AUTO_RUN_PREFIX = "auto:"
# Limit the files per commit so that a failure late in a large backlog loses little work.
FILES_PER_BATCH = 100_000


def start_landing_stream(
    store: Store,
    folder: str,
    *,
    pattern: str = f"*{BATCH_SUFFIX}",
    refresh: bool = False,
    arrivals: DataFrame | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each new, valid batch file under ``folder`` to the raw history exactly once, and log each file's outcome.

    A file that is corrupt or has an invalid line is rejected entirely without blocking others. Each file name is
    processed once, so a corrected file needs a new name. Files that do not match the glob ``pattern`` are not logged.

    With ``refresh``, the stored models are updated in the same commit as the history. ``landed_at`` is set to the
    load time, unless a replay supplies each line's original timestamp through ``arrivals``.
    """

    def ingest_batch(run: Run, files: DataFrame) -> None:
        lines = staged(unpack_lines(files.drop("landed_at"), folder))
        if arrivals is None:
            lines = lines.withColumn("landed_at", F.current_timestamp())
        else:
            join_keys = ["data_file", "line_number"]
            lines = staged(
                lines.join(
                    as_lookup(arrivals.select(*join_keys, "landed_at")),
                    join_keys,
                    "left",
                )
            )
        ingest_files(run, lines, AUTO_RUN_PREFIX)
        if refresh:
            refresh_models(run)

    files = watch_files(store.spark, folder, pattern, files_per_batch)
    return start_stream(
        files,
        store,
        "landing",
        ingest_batch,
        every=every,
        wait_for_turn=lambda: wait_while_paused(store),
    )
