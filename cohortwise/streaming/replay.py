"""Replay stored rows through a streaming job, for backfills and test runs.

Rows are written unchanged to a watched folder, one chunk at a time. The job is started for each chunk and stops
once it has caught up, so every chunk after the first also exercises a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwise.operators.sizing import as_lookup
from cohortwise.sources.batches import write_batch_files
from cohortwise.storage.scratch import allocate_scratch_folder

NUM_CHUNKS = 3


class TableFeed:
    """Replays a table as Parquet files, in chunks ordered by a timestamp column."""

    def __init__(self, df: DataFrame, timestamp_col: str) -> None:
        self.folder = allocate_scratch_folder(df.sparkSession, "feed")
        self._rows = df
        self._portion = _chunk_number(df, timestamp_col)

    def release(self, chunk: int) -> None:
        self._rows.filter(self._portion == chunk).write.mode("append").parquet(
            self.folder
        )

    def stream(self) -> DataFrame:
        return self._rows.sparkSession.readStream.schema(self._rows.schema).parquet(
            self.folder
        )


class LandingFeed:
    """Replays ``batch_lines`` rows as complete files, in their original arrival order."""

    def __init__(self, lines: DataFrame) -> None:
        self.folder = allocate_scratch_folder(lines.sparkSession, "landing")
        self._lines = lines
        self._files = lines.groupBy("data_file").agg(
            F.min("landed_at").alias("landed_at")
        )
        self._portion = _chunk_number(self._files, "landed_at")

    def release(self, chunk: int) -> DataFrame:
        chunk_files = self._files.filter(self._portion == chunk).select("data_file")
        return write_batch_files(
            self._lines.join(as_lookup(chunk_files), "data_file", "semi"), self.folder
        )


def replay_feeds(
    start_query: Callable[[], StreamingQuery], *feeds: TableFeed | LandingFeed
) -> None:
    """Write the feeds one chunk at a time, running the streaming query to completion after each chunk."""
    for chunk in range(NUM_CHUNKS):
        for feed in feeds:
            feed.release(chunk)
        start_query().awaitTermination()


def _chunk_number(df: DataFrame, timestamp_col: str) -> Column:
    """Return each row's chunk number, using timestamp quantiles to get chunks of roughly equal size."""
    micros = F.unix_micros(timestamp_col)
    quantiles = [i / NUM_CHUNKS for i in range(1, NUM_CHUNKS)]
    boundaries = df.select(F.percentile_approx(micros, quantiles, 100)).first()[0] or []
    return sum(
        (F.when(micros > boundary, 1).otherwise(0) for boundary in boundaries), F.lit(0)
    )
