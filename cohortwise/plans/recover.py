"""Disaster recovery: rebuild a store from the landing files alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.errors import ConfirmationRequiredError
from cohortwise.models.graph import RAW
from cohortwise.plans.build import full_refresh
from cohortwise.plans.history import FILE_LOG, LOADED, ingest_files
from cohortwise.plans.load import BATCH_COUNTS_TABLE
from cohortwise.plans.pause import undisturbed_run
from cohortwise.storage.store import Store

# Load run ID prefix for rows reloaded during recovery.
RECOVERY_RUN_PREFIX = "s3-recovery:"


def recover(
    store: Store,
    lines: DataFrame,
    questions: DataFrame,
    scales: DataFrame,
    *,
    discard_history: bool = False,
) -> DataFrame:
    """Replace the raw history with the given landing files, rebuild every model, and return the skipped files.

    Data that exists only in the old history is lost, so the caller must pass ``discard_history=True``.
    The rebuild is atomic: readers see the old tables until it commits, and a failure leaves them unchanged.
    """
    if not discard_history:
        raise ConfirmationRequiredError(
            "Recovery empties the raw history; confirm that the landing area is complete"
        )
    with undisturbed_run(store) as run:
        replay_landing(run, lines)
        full_refresh(run, questions, scales)
    return run[FILE_LOG].filter(F.col("outcome") != LOADED)


def replay_landing(run: Run, lines: DataFrame) -> None:
    """Rebuild the raw history and file log from the given files, skipping and logging invalid ones."""
    for name in (RAW, FILE_LOG, BATCH_COUNTS_TABLE):
        run.forget(name)
    ingest_files(run, lines, RECOVERY_RUN_PREFIX)
