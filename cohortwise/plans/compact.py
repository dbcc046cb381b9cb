"""Compact tables that frequent small runs have fragmented across many folders."""

from __future__ import annotations

from cohortwise.plans.load import BATCH_COUNTS_TABLE, update_batch_counts
from cohortwise.storage.store import Run


def compact_tables(run: Run, min_folders: int) -> list[str]:
    """Compact each table with at least ``min_folders`` folders into one, and return the compacted table names.

    The raw history is skipped while it has rows the models have not consumed. The loader's batch counts would block
    compaction in the same way, indefinitely if only ingest appends rows, so they are updated first.
    """
    if BATCH_COUNTS_TABLE in run:
        update_batch_counts(run)
    return [
        name
        for name in run
        if len(run.folders(name)) >= min_folders and run.compact(name)
    ]
