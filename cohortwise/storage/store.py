"""Named Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder in place corrupts the table if the job fails midway. A run therefore only writes new
folders, using Spark's built-in writer, and commits by creating a small JSON file that lists every table's
folders. Readers use the latest commit file, so folders written by a failed run are never visible.

This is the only module that knows the storage layout, so it is the one to replace on a platform whose table
format supports ``MERGE``.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwise.errors import DataQualityError, ConcurrentRunError, MissingTableError
from cohortwise.operators.compare import (
    CHANGE_TYPE_COLUMN,
    DELETE,
    UPDATE,
    drop_superseded,
)
from cohortwise.storage import paths
from cohortwise.storage.scratch import allocate_scratch_folder

log = logging.getLogger(__name__)

_UPSERT_NUMBER_COLUMN = "_upsert_number"


@dataclass(frozen=True)
class _TableMetadata:
    """A table's entry in a commit file.

    ``folders`` hold the base data and ``upserts`` hold later changes, which are merged on read by ``key``.
    ``read_by`` tracks each consumer's offset as the number of folders it has consumed.
    """

    schema: dict
    folders: list[str]
    key: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    read_by: dict[str, int] = field(default_factory=dict)


class Snapshot:
    """A view of a store's tables and progress markers as of one commit, isolated from later runs."""

    def __init__(self, store: Store, version: int) -> None:
        self.store = store
        self.spark = store.spark
        self.version = version
        commit = (
            json.loads(paths.read_text(self.spark, store.commit_file(version)))
            if version
            else {}
        )
        self.marks: dict[str, int | bool] = commit.get("marks", {})
        self._tables = {
            name: _TableMetadata(**entry)
            for name, entry in commit.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def __getitem__(self, name: str) -> DataFrame:
        table = self._table(name)
        schema = StructType.fromJson(table.schema)
        if not table.upserts:
            return self._scan(schema, table.folders)

        merge_schema = (
            StructType(list(schema))
            .add(CHANGE_TYPE_COLUMN, "string")
            .add(_UPSERT_NUMBER_COLUMN, "integer")
        )
        df = self._scan(merge_schema, table.folders + table.upserts).filter(
            ~F.col(CHANGE_TYPE_COLUMN).eqNullSafe(DELETE)
        )
        if later_upserts := table.upserts if table.folders else table.upserts[1:]:
            df = drop_superseded(
                df,
                self._scan(merge_schema, later_upserts),
                table.key,
                _UPSERT_NUMBER_COLUMN,
            )
        return df.select(schema.names)

    def table_like(self, name: str, template: DataFrame) -> DataFrame:
        """Read a table, adding missing template columns as nulls. Returns an empty DataFrame if it does not exist."""
        if name not in self:
            return template.limit(0)
        df = self[name]
        return df.withColumns(
            {c: F.lit(None).cast(t) for c, t in template.dtypes if c not in df.columns}
        )

    def appended_since(self, baseline: Snapshot, name: str) -> DataFrame:
        """Return rows added to an append-only table since ``baseline``, which must not predate its last compaction."""
        table = self._table(name)
        baseline_folders = (
            set(baseline._tables[name].folders) if name in baseline else set()
        )
        return self._scan(
            StructType.fromJson(table.schema),
            [f for f in table.folders if f not in baseline_folders],
        )

    def folders(self, name: str) -> list[str]:
        """Return the table's data folders. A retention job may delete folders that no retained commit references."""
        table = self._table(name)
        return [self._location(folder) for folder in table.folders + table.upserts]

    def in_new_session(self) -> Snapshot:
        """Open the same commit in a new Spark session with its own temporary views."""
        return Store(self.spark.newSession(), self.store.root).snapshot(self.version)

    def _table(self, name: str) -> _TableMetadata:
        if name not in self:
            raise MissingTableError(f"{self.store.root} has no table {name}")
        return self._tables[name]

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._location, folders))

    def _location(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.store.root}/{folder}"


class Run(Snapshot):
    """A write transaction on a snapshot. It reads its own writes, and threads may write different tables concurrently.

    Every write returns a fresh scan of the written rows, so downstream steps do not recompute them.
    """

    def __init__(self, store: Store, version: int) -> None:
        super().__init__(store, version)
        self._unchanged = self._commit_text()

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df``."""
        self._tables[name] = _TableMetadata(
            df.schema.jsonValue(), [self._write(name, df, partition_by)]
        )
        return self[name]

    def attach(self, name: str, path: str, schema: StructType) -> DataFrame:
        """Register existing Parquet files as a table without copying them. The files are never modified."""
        self._tables[name] = _TableMetadata(
            schema.jsonValue(), [paths.qualify_path(self.spark, path)]
        )
        return self[name]

    def forget(self, name: str) -> None:
        """Drop a table from the next commit without deleting its files."""
        self._tables.pop(name, None)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed. New columns are null in existing rows."""
        table = self._widened(name, df.schema)
        if table.upserts:
            raise ValueError(
                f"{name} is maintained by upserts and cannot be appended to"
            )
        folder = self._write(name, df)
        self._tables[name] = replace(table, folders=[*table.folders, folder])
        return self._scan(df.schema, [folder])

    def upsert(self, name: str, changes: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``changes``, which must have at most one row per key, without rewriting existing data.

        ``change_type`` marks each row as an insert, update or delete. If the column is missing, every row is an
        update, which also inserts new keys but is more expensive to read than an explicit insert. New columns
        are added to the schema and are null in existing rows.
        """
        if CHANGE_TYPE_COLUMN not in changes.columns:
            changes = changes.withColumn(CHANGE_TYPE_COLUMN, F.lit(UPDATE))
        table = self._widened(name, changes.drop(CHANGE_TYPE_COLUMN).schema)
        folder = self._write(
            name,
            changes.withColumn(_UPSERT_NUMBER_COLUMN, F.lit(len(table.upserts) + 1)),
        )
        self._tables[name] = replace(
            table, key=list(key), upserts=[*table.upserts, folder]
        )
        return self._scan(changes.schema, [folder])

    def take_unread(self, name: str, consumer: str) -> DataFrame:
        """Return rows appended since the consumer's offset and advance it. Replacing the table resets the offset."""
        table = self._table(name)
        unread_folders = table.folders[table.read_by.get(consumer, 0) :]
        self._tables[name] = replace(
            table, read_by={**table.read_by, consumer: len(table.folders)}
        )
        return self._scan(StructType.fromJson(table.schema), unread_folders)

    def compact(self, name: str) -> bool:
        """Compact a multi-folder table into one folder, unless a consumer still has unread folders."""
        table = self._table(name)
        if len(self.folders(name)) < 2 or any(
            offset < len(table.folders) for offset in table.read_by.values()
        ):
            return False
        self.replace(name, self[name])
        self._tables[name] = replace(
            self._tables[name], read_by=dict.fromkeys(table.read_by, 1)
        )
        return True

    def commit(self) -> None:
        """Make the run's changes visible to readers. No commit is written if nothing changed."""
        commit_json = self._commit_text()
        if commit_json == self._unchanged:
            return
        try:
            paths.create_text_file(
                self.spark, self.store.commit_file(self.version + 1), commit_json
            )
        except FileExistsError:
            raise ConcurrentRunError(
                f"{self.store.root} has moved on from version {self.version}"
            ) from None
        log.info("Committed version %d of %s", self.version + 1, self.store.root)

    def _commit_text(self) -> str:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return json.dumps({"marks": self.marks, "tables": tables}, sort_keys=True)

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = f"tables/{name}/{self.version + 1:08d}-{uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(self._location(folder))
        return folder

    def _widened(self, name: str, incoming_schema: StructType) -> _TableMetadata:
        """Return the table's metadata with new columns appended to its schema. Rejects type changes."""
        table = self._tables.get(name) or _TableMetadata(
            incoming_schema.jsonValue(), []
        )
        columns = {column.name: column for column in StructType.fromJson(table.schema)}
        for column in incoming_schema:
            existing = columns.setdefault(column.name, column)
            if existing.dataType.simpleString() != column.dataType.simpleString():
                raise DataQualityError(
                    f"{name}.{column.name} is stored as {existing.dataType.simpleString()}"
                )
        return replace(table, schema=StructType(list(columns.values())).jsonValue())


class Store:
    """A folder of tables that supports a single writer and any number of concurrent readers.

    ::

        with store.run() as run:
            run.append("raw_deliveries", deliveries)
            run.upsert("load_runs", attempts, key=["run_id"])
        store["load_runs"].show()
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._version_seen = 0

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty temporary store in the cluster's shared folder."""
        return cls(spark, allocate_scratch_folder(spark, "store"))

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables at ``version``, which defaults to the latest commit."""
        return Snapshot(self, self.latest_version() if version is None else version)

    @contextmanager
    def run(self) -> Iterator[Run]:
        """Open a transaction that commits atomically on exit, unless the block raises."""
        run = Run(self, self.latest_version())
        yield run
        run.commit()

    def apply_once(
        self, feed_name: str, batch_id: int, process_batch: Callable[[Run], object]
    ) -> bool:
        """Process one batch of a feed idempotently. Returns False if the batch was already committed."""
        with self.run() as run:
            is_new = batch_id > run.marks.get(feed_name, -1)
            if is_new:
                process_batch(run)
                run.marks[feed_name] = batch_id
        return is_new

    def latest_version(self) -> int:
        """Return the latest commit version, or 0 for an empty store.

        Commits are listed once. Later calls only probe for newer versions, so streams stay fast as the log grows.
        """
        version = self._version_seen
        if not paths.exists(self.spark, self.commit_file(version)):
            latest_file = paths.last_name(self.spark, f"{self.root}/commits", "*.json")
            version = int(latest_file.removesuffix(".json")) if latest_file else 0
        while paths.exists(self.spark, self.commit_file(version + 1)):
            version += 1
        self._version_seen = version
        return version

    def commit_file(self, version: int) -> str:
        return f"{self.root}/commits/{version:08d}.json"
