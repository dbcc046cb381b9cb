"""What a task does with a named file. Content always passes through one block at a time, never whole."""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

READ_BUFFER_BYTES = 4 * 2**20
SMALL_READ_BUFFER_BYTES = 64 * 2**10
READ_BATCH_ROWS = 10_000
GZIP_LEVEL = 3
# What unzipping raises for cut-off or corrupt bytes. A failure of the storage is none of these, and fails the task.
CORRUPTION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

_HIERARCHICAL_FILESYSTEMS = ("local", "hdfs")
_UNSAFE_KEY_PATTERN = re.compile(
    r"""
    [^A-Za-z0-9_.=/-]                                 # not portable between file systems
    | (?<![^/])[._/] | /\Z                            # would hide the file, leave the root or name a folder
    | \.(?=(?i:bz2|deflate|gzip|lz4|snappy|zstd?)\Z)  # would be read with a codec that was not used
    """,
    re.VERBOSE,
)


def encode_key_as_path(key: str) -> str:
    """The key as a relative path. Ordinary keys stay as they are; anything risky is percent-encoded."""
    return _UNSAFE_KEY_PATTERN.sub(
        lambda found: "".join(f"%{byte:02X}" for byte in found[0].encode()), key
    )


def compress_block(content: bytes) -> bytes:
    """Gzip one block. Gzipped blocks written one after another are themselves a valid gzip file."""
    return gzip.compress(content, GZIP_LEVEL, mtime=0)


def iter_blocks_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Each ``key`` of the sorted rows with a stream of its ``packed`` blocks, copied out one at a time."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["key"].to_pylist(), batch["packed"])
    )
    for key, blocks in groupby(rows, itemgetter(0)):
        yield key, (packed.as_py() for _, packed in blocks)


def summarise_file(key: str, chunks: Iterable[bytes]) -> dict:
    """A file's checksum, its number of lines, and that number without the blank lines at its end."""
    digest = hashlib.sha256()
    line_breaks = content_lines = 0
    for chunk in chunks:
        digest.update(chunk)
        if content := chunk.rstrip():
            content_lines = line_breaks + content.count(b"\n") + 1
        line_breaks += chunk.count(b"\n")
    return {
        "key": key,
        "sha256": digest.hexdigest(),
        "line_count": max(line_breaks, content_lines),
        "content_line_count": content_lines,
    }


def summarise_packed(key: str, blocks: Iterable[bytes]) -> dict:
    """Like :func:`summarise`, for gzipped blocks."""
    return summarise_file(key, map(gzip.decompress, blocks))


class ObjectFolder:
    """Files under a fully qualified root, addressed by key and gzipped if the key ends in ``.gz``."""

    def __init__(self, root: str) -> None:
        scheme, _, location = root.partition(":")
        uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
        self.files, self.base = fs.FileSystem.from_uri(uri)

    def inspect(self, key: str) -> dict | None:
        """The summary of a stored file's unzipped content, or None if there is no such file."""
        path = self._path(key)
        if not self.files.get_file_info(path).is_file:
            return None
        with self.files.open_input_stream(
            path, compression="gzip" if _is_gzip(key) else None
        ) as stream:
            return summarise_file(
                key, iter(partial(stream.read, READ_BUFFER_BYTES), b"")
            )

    def read_lines(self, name: str) -> Iterator[list[bytes]]:
        """The unzipped lines of the file stored under that name, some at a time. May raise one of ``DAMAGE``."""
        with self.files.open_input_stream(
            posixpath.join(self.base, name), None, READ_BUFFER_BYTES
        ) as stored:
            stream = (
                gzip.GzipFile(fileobj=stored, mode="rb") if _is_gzip(name) else stored
            )
            unfinished: list[bytes] = []
            while chunk := stream.read(READ_BUFFER_BYTES):
                *lines, rest = chunk.split(b"\n")
                if lines:
                    yield [b"".join([*unfinished, lines[0]]), *lines[1:]]
                    unfinished = []
                unfinished.append(rest)
            if last := b"".join(unfinished):
                yield [last]

    def create(self, key: str, blocks: Iterable[bytes]) -> dict:
        """Like :meth:`replace`, but refuse to change a file.

        Finding the same content there is success, which makes retried tasks and reruns harmless.
        """
        if stored := self.inspect(key):
            if stored != summarise_packed(key, blocks):
                raise FileExistsError(f"{key} exists with other content")
            return stored
        return self.replace(key, blocks)

    def replace(self, key: str, blocks: Iterable[bytes]) -> dict:
        """Write packed blocks under a hidden name and move the file into place, so that it appears whole."""
        path = self._path(key)
        self.files.create_dir(posixpath.dirname(path))
        draft = posixpath.join(posixpath.dirname(path), f".{uuid4().hex}.draft")
        with self.files.open_output_stream(draft, compression=None) as stream:

            def written(block: bytes) -> bytes:
                content = gzip.decompress(block)
                stream.write(block if _is_gzip(key) else content)
                return content

            summary = summarise_file(key, map(written, blocks))
        self.files.move(draft, path)
        return summary

    def write_parquet(
        self, key: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
    ) -> str:
        """Write a Parquet file and return its checksum. An attempt that stops leaves nothing in the file's folder."""
        path = self._path(key)
        self.files.create_dir(posixpath.dirname(path))
        draft = posixpath.join(self.base, f".{uuid4().hex}.draft")
        with pq.ParquetWriter(draft, schema, self.files, store_schema=False) as writer:
            for batch in batches:
                writer.write_batch(batch)
        self.files.move(draft, path)
        digest = hashlib.sha256()
        with self.files.open_input_stream(path, compression=None) as stream:
            while chunk := stream.read(SMALL_READ_BUFFER_BYTES):
                digest.update(chunk)
        return digest.hexdigest()

    def read_parquet(self, key: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """The schema's columns of a Parquet file, some rows at a time. A column that the file lacks is null."""
        with self.files.open_input_file(self._path(key)) as stored:
            for batch in pq.ParquetFile(stored).iter_batches(
                READ_BATCH_ROWS, columns=schema.names, use_threads=False
            ):
                found = dict(zip(batch.schema.names, batch.columns))
                columns = [
                    found[f.name] if f.name in found else pa.nulls(len(batch), f.type)
                    for f in schema
                ]
                yield pa.record_batch(columns, schema=schema)

    def read_text(self, key: str) -> str | None:
        """The content of a small control file, or None if there is no such file."""
        if not self.files.get_file_info(self._path(key)).is_file:
            return None
        with self.files.open_input_file(self._path(key)) as stored:
            return stored.read().decode()

    def entries(
        self, name: str = "", *, recursive: bool = False
    ) -> Iterator[tuple[str, bool]]:
        """The stored name of everything within a folder that is not hidden, and whether it is a file."""
        for entry in self.files.get_file_info(
            fs.FileSelector(posixpath.join(self.base, name), recursive=recursive)
        ):
            found = entry.path.removeprefix(self.base).lstrip("/")
            if not any(part.startswith((".", "_")) for part in found.split("/")):
                yield found, entry.is_file

    def subfolders(self, key: str) -> list[str]:
        """The names of the folders directly within one, if it exists."""
        entries = self.files.get_file_info(
            fs.FileSelector(self._path(key), allow_not_found=True)
        )
        return [entry.base_name for entry in entries if not entry.is_file]

    def move_folder(self, key: str, new_key: str) -> None:
        """Move a folder to a new place. If it is not there, perhaps after an earlier attempt, nothing happens."""
        source = self._path(key)
        target = self._path(new_key)
        if self.files.get_file_info(source).type == fs.FileType.NotFound:
            return
        if self.files.type_name in _HIERARCHICAL_FILESYSTEMS:
            self.files.create_dir(posixpath.dirname(target))
            self.files.move(source, target)
            return
        for entry in self.files.get_file_info(fs.FileSelector(source, recursive=True)):
            if entry.is_file:
                self.files.move(entry.path, target + entry.path.removeprefix(source))

    def _path(self, key: str) -> str:
        return posixpath.join(self.base, encode_key_as_path(key))


def _is_gzip(key: str) -> bool:
    return key.lower().endswith(".gz")
