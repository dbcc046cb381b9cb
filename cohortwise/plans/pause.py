"""Pause automatic ingest while a long-running job writes to the same store.

When two runs overlap, the second commit is rejected. Without a pause, the long-running job would always fail.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from cohortwise.storage.store import Run, Store

log = logging.getLogger(__name__)

INGEST_PAUSED = "ingest_paused"
POLL_SECONDS = 2


def is_ingest_paused(store: Store) -> bool:
    """Return whether ingest is currently paused."""
    return bool(store.snapshot().marks.get(INGEST_PAUSED))


def wait_while_paused(store: Store) -> None:
    """Block until ingest is resumed. Files that arrive in the meantime remain in the landing area."""
    if is_ingest_paused(store):
        log.warning("Ingest into %s is paused by another job", store.root)
        while is_ingest_paused(store):
            time.sleep(POLL_SECONDS)


@contextmanager
def ingest_paused(store: Store) -> Iterator[None]:
    """Pause automatic ingest across processes and resume it on exit, even if the block raises.

    If the process is killed, ingest stays paused until the job is rerun.
    """
    with store.run() as run:
        run.marks[INGEST_PAUSED] = True
    try:
        yield
    finally:
        with store.run() as run:
            run.marks[INGEST_PAUSED] = False


@contextmanager
def undisturbed_run(store: Store) -> Iterator[Run]:
    """Open a run with automatic ingest paused so that ingest cannot cause a commit conflict."""
    with ingest_paused(store), store.run() as run:
        yield run
