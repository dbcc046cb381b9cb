"""Checksums and sinks for text files that need exact file names, such as batches and their manifests.

Spark's built-in writers generate their own file names, so tasks write these files directly. Regardless of file
size, lines are sorted, concatenated and compressed in blocks across the cluster. Partial SHA-256 digests cannot be
merged, so a single task then streams each file's blocks through the checksum and into storage in constant memory.

Checksums and sinks return one summary per file: ``key``, ``sha256``, ``line_count`` and ``content_line_count``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, starmap

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwise.storage import object_io, paths
from cohortwise.storage.scratch import checkpointed

# Serialize this module with the task closure so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(object_io)

LINES_PER_BLOCK = 2_000

_SUMMARY_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "sha256": pa.string(),
        "line_count": pa.int64(),
        "content_line_count": pa.int64(),
    }
)
_SUMMARIES_PER_BATCH = 10_000


def to_file_lines(
    df: DataFrame, key: Column, position: Column, text: Column, line_ending: str = "\n"
) -> DataFrame:
    """Convert each row to a line with a file ``key``, an integer sort ``position`` and binary ``content``."""
    content = F.concat(text, F.lit(line_ending)).cast("binary")
    return df.select(
        key.alias("key"), position.alias("position"), content.alias("content")
    )


def summarise_files(lines: DataFrame) -> DataFrame:
    """Compute file summaries from the output of :func:`to_file_lines` without writing the files."""

    def summarise_partition(batches):
        return starmap(
            object_io.summarise_packed, object_io.iter_blocks_by_file(batches)
        )

    return _compute_summaries(_compress_blocks(lines), summarise_partition)


def create_files(lines: DataFrame, root: str) -> DataFrame:
    """Write the result of :func:`file_lines` now. A file that exists with other content fails the job."""
    root_uri = _prepare_folder(lines.sparkSession, root)

    def write_partition(batches):
        return starmap(
            object_io.ObjectFolder(root_uri).create,
            object_io.iter_blocks_by_file(batches),
        )

    return checkpointed(_compute_summaries(_compress_blocks(lines), write_partition))


def replace_files(lines: DataFrame, root: str) -> DataFrame:
    """Like :func:`create_files`, but atomically overwrite existing files."""
    root_uri = _prepare_folder(lines.sparkSession, root)

    def write_partition(batches):
        return starmap(
            object_io.ObjectFolder(root_uri).replace,
            object_io.iter_blocks_by_file(batches),
        )

    return checkpointed(_compute_summaries(_compress_blocks(lines), write_partition))


def create_one_line_files(
    df: DataFrame, key: Column, text: Column, root: str
) -> DataFrame:
    """Like :func:`create_files`, but write one file per row, which needs no sorting or concatenation."""
    root_uri = _prepare_folder(df.sparkSession, root)

    def write_partition(batches):
        folder = object_io.ObjectFolder(root_uri)
        for batch in batches:
            for file in batch.to_pylist():
                yield folder.create(
                    file["key"], [object_io.compress_block(file["content"])]
                )

    return checkpointed(
        _compute_summaries(
            repartition_across_cores(to_file_lines(df, key, F.lit(1), text)),
            write_partition,
        )
    )


def inspect_files(keys: DataFrame, root: str) -> DataFrame:
    """Eagerly read and summarise the files named in ``key``, skipping missing ones. Never lists ``root``."""
    root_uri = paths.qualify_path(keys.sparkSession, root)

    def inspect_partition(batches):
        folder = object_io.ObjectFolder(root_uri)
        for batch in batches:
            yield from filter(None, map(folder.inspect, batch["key"].to_pylist()))

    return checkpointed(
        _compute_summaries(
            repartition_across_cores(keys.select("key")).distinct(), inspect_partition
        )
    )


def with_file_text(files: DataFrame, root: str) -> DataFrame:
    """Add a ``text`` column with the contents of the small control file named in ``key``, or null if it is missing."""
    root_uri = paths.qualify_path(files.sparkSession, root)

    def read_partition(batches):
        folder = object_io.ObjectFolder(root_uri)
        for batch in batches:
            yield batch.append_column(
                "text",
                pa.array(map(folder.read_text, batch["key"].to_pylist()), pa.string()),
            )

    return repartition_across_cores(files).mapInArrow(
        read_partition, f"{files.schema.toNullable().toDDL()}, text string"
    )


def key_from_uri(spark: SparkSession, root: str, file_uri: Column) -> Column:
    """Extract a file's key from the URI reported by a Spark scan."""

    def url_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    def strip_scheme_and_authority(uri: Column) -> Column:
        return F.regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")

    prefix = strip_scheme_and_authority(
        F.lit(paths.qualify_path(spark, root).rstrip("/") + "/")
    )
    return url_decode(
        F.substr(strip_scheme_and_authority(url_decode(file_uri)), F.length(prefix) + 1)
    )


def _compress_blocks(lines: DataFrame) -> DataFrame:
    """Compress lines in blocks, then repartition by file key and sort each file's blocks."""

    def compress(block: pa.Table) -> pa.Table:
        sorted_lines = block.sort_by(
            [("position", "ascending"), ("content", "ascending")]
        )
        compressed = object_io.compress_block(
            b"".join(sorted_lines["content"].to_pylist())
        )
        return (
            block.select(["key", "block"])
            .slice(0, 1)
            .append_column("packed", pa.array([compressed]))
        )

    return (
        lines.withColumn("block", F.floor(F.col("position") / LINES_PER_BLOCK))
        .groupBy("key", "block")
        .applyInArrow(compress, "key string, block bigint, packed binary")
        .repartition("key")
        .sortWithinPartitions("key", "block")
    )


def repartition_across_cores(files: DataFrame) -> DataFrame:
    """Repartition by key to the default parallelism, since the cost is in opening files rather than in row size."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, "key")


def _prepare_folder(spark: SparkSession, root: str) -> str:
    paths.make_folder(spark, root)
    return paths.qualify_path(spark, root)


def _compute_summaries(
    df: DataFrame, summarise: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]]
) -> DataFrame:
    def iter_summary_batches(batches):
        for summaries in batched(summarise(batches), _SUMMARIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(summaries), _SUMMARY_SCHEMA)

    return df.mapInArrow(iter_summary_batches, from_arrow_schema(_SUMMARY_SCHEMA))
