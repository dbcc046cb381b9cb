"""Read text files as numbered lines, in batch or streaming mode. Files ending in ``.gz`` are decompressed."""

from __future__ import annotations

import posixpath
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cohortwise.operators.sizing import as_lookup
from cohortwise.storage import object_io, paths
from cohortwise.storage.objects import repartition_across_cores, key_from_uri
from cohortwise.storage.scratch import staged

CORRUPTION_COLUMN = "damage"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_UNPACKED_SCHEMA = pa.schema(
    {"line_number": pa.int64(), "content": pa.binary(), CORRUPTION_COLUMN: pa.string()}
)


def scan_text(
    reader: DataFrameReader, root: str, pattern: str, line_sep: str = "\n"
) -> DataFrame:
    """Read the lines of all files under ``root`` whose names match the glob, for :func:`with_line_numbers`."""
    lines = reader.text(
        root, lineSep=line_sep, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return lines.select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_size").alias("file_bytes"),
    )


def with_line_numbers(scanned_lines: DataFrame, root: str) -> DataFrame:
    """Add ``data_file`` (relative to ``root``) and a one-based ``line_number`` to each scanned line.

    A task reads a file block in order, so the block's lines get consecutive row IDs. Offsetting these by the line
    count of the preceding blocks gives the line number without shuffling any text.
    """
    staged_lines = staged(
        scanned_lines.withColumn("row_id", F.monotonically_increasing_id())
    )
    preceding_blocks = (
        Window.partitionBy("file_uri")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = staged_lines.groupBy("file_uri", "block_start").agg(
        key_from_uri(staged_lines.sparkSession, root, F.col("file_uri")).alias(
            "data_file"
        ),
        (
            F.zeroifnull(F.sum(F.count("*")).over(preceding_blocks))
            - F.min("row_id")
            + 1
        ).alias("offset"),
    )
    line_number = (F.col("row_id") + F.col("offset")).alias("line_number")
    lines_with_offsets = staged_lines.join(
        as_lookup(block_offsets), ["file_uri", "block_start"]
    )
    return lines_with_offsets.select(
        "data_file", line_number, "line_text", "landed_at", "file_bytes"
    )


def list_files(
    reader: DataFrameReader | DataStreamReader, root: str, pattern: str
) -> DataFrame:
    """List the files under ``root`` whose names match the glob, for :func:`unpack_lines`. No file is opened."""
    return select_file_metadata(
        reader.load(
            root,
            "binaryFile",
            BINARY_FILE_SCHEMA,
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
        ),
        root,
    )


def watch_files(
    spark: SparkSession, root: str, pattern: str, files_per_batch: int
) -> DataFrame:
    """Return a streaming :func:`list_files` that uses one listing task per core instead of one per file.

    A file source takes its listing parallelism from the session that defined it. The source is therefore created in
    a separate session and shared through a global temp view, leaving the caller's configuration unchanged.
    """
    source_session = spark.newSession()
    inherited_conf = source_session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            source_session.conf.set(name, value)
    source_session.conf.set(
        LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
    )
    reader = source_session.readStream.option("maxFilesPerTrigger", files_per_batch)
    view_name = f"watched_{uuid4().hex}"
    list_files(reader, root, pattern).createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def find_files(spark: SparkSession, root: str, file_name: str) -> DataFrame:
    """Find the files named ``file_name`` under ``root``, for :func:`unpack_lines`.

    Top-level directories are searched in parallel.
    """
    root_uri = paths.qualify_path(spark, root)

    def list_root_entries(_):
        entries = [
            {"key": key, "is_file": is_file}
            for key, is_file in object_io.ObjectFolder(root_uri).entries()
        ]
        if entries:
            yield pa.RecordBatch.from_pylist(entries)

    def find_matching_paths(batches):
        folder = object_io.ObjectFolder(root_uri)
        for batch in batches:
            matches = []
            for root_entry in batch.to_pylist():
                entries = (
                    [(root_entry["key"], True)]
                    if root_entry["is_file"]
                    else folder.entries(root_entry["key"], recursive=True)
                )
                matches += [
                    key
                    for key, is_file in entries
                    if is_file and posixpath.basename(key) == file_name
                ]
            yield pa.record_batch({"path": pa.array(matches, pa.string())})

    root_entries = spark.range(1, numPartitions=1).mapInArrow(
        list_root_entries, "key string, is_file boolean"
    )
    return (
        repartition_across_cores(root_entries)
        .mapInArrow(find_matching_paths, "path string")
        .withColumn("data_file", F.col("path"))
    )


def select_file_metadata(files: DataFrame, root: str, *extra_columns: str) -> DataFrame:
    """Select ``path``, ``data_file``, ``landed_at`` and any ``extra_columns`` from a ``binaryFile`` scan."""
    data_file = key_from_uri(files.sparkSession, root, F.col("_metadata.file_path"))
    return files.select(
        "path",
        data_file.alias("data_file"),
        F.col("modificationTime").alias("landed_at"),
        *extra_columns,
    )


def unpack_lines(files: DataFrame, root: str) -> DataFrame:
    """Stream each listed file into ``line_number`` and ``line_text`` rows, preserving its exact content.

    Spark's text reader would strip a byte-order mark, and a corrupt archive would either fail the job or be silently
    truncated. Here a corrupt file ends with an empty line that has the error message in ``damage``, so the whole file
    can be excluded. Gzip files are not splittable, so no parallelism is lost.
    """
    root_uri = paths.qualify_path(files.sparkSession, root)

    def read_partition(batches):
        folder = object_io.ObjectFolder(root_uri)
        for file_row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):

            def build_record_batch(
                lines: list[bytes], start_line: int, error_message: str | None = None
            ) -> pa.RecordBatch:
                line_data = pa.record_batch(
                    [
                        range(start_line, start_line + len(lines)),
                        lines,
                        [error_message] * len(lines),
                    ],
                    _UNPACKED_SCHEMA,
                )
                metadata = file_row.drop_columns("path").take(pa.repeat(0, len(lines)))
                return pa.record_batch(
                    metadata.columns + line_data.columns,
                    metadata.column_names + line_data.column_names,
                )

            line_number = 1
            try:
                for lines in folder.read_lines(
                    file_row["path"][0].as_py().removeprefix(root_uri).lstrip("/")
                ):
                    yield build_record_batch(lines, line_number)
                    line_number += len(lines)
            except object_io.CORRUPTION_ERRORS as error:
                yield build_record_batch(
                    [b""], line_number, f"The archive is damaged: {error}"
                )

    schema = f"{files.drop('path').schema.toNullable().toDDL()}, line_number bigint, content binary, {CORRUPTION_COLUMN} string"
    line_text = F.col("content").cast("string").alias("line_text")
    extra_columns = files.drop("path", "data_file").columns
    return files.mapInArrow(read_partition, schema).select(
        "data_file", "line_number", line_text, *extra_columns, CORRUPTION_COLUMN
    )


def read_lines(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Read the files under ``root`` into the ``batch_lines`` schema, plus the ``damage`` column.

    The result is staged so that downstream steps can split the lines of a single large file across tasks.
    """
    return staged(unpack_lines(list_files(spark.read, root, pattern), root))
