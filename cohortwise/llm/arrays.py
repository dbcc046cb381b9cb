"""Small numpy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of the SplitMix64 generator."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the length of the array."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.unique`` with its inverse, and about twice as fast for evenly spread 64-bit values.

    Sorting values is far quicker than sorting indices. So each position rides in the low bits of its hash, and a
    merge sort, which takes linear time on nearly sorted input, settles the few that differ only in those bits.
    """
    low_bits = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)) & low_bits
    ).view(np.int64)
    nearly_sorted = hashes[order]
    correction = np.argsort(nearly_sorted, kind="stable")
    in_order = nearly_sorted[correction]
    bounds = find_run_boundaries(in_order)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order[correction]] = np.repeat(
        np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds)
    )
    return in_order[bounds[:-1]], inverse


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes start, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to no more than ``limit`` plus one element."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_boundaries(sizes_to_offsets(sizes)[1:] // limit).tolist()
        )
    )


def label_components_from_edges(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each of ``size`` vertices, the smallest vertex that the edges connect it with."""
    root = np.arange(size)
    while (apart := root[left] != root[right]).any():
        left = root[left[apart]]
        right = root[right[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (above := root[root])).any():
            root = above
    return root


def label_components_from_adjacency(adjacent: np.ndarray) -> np.ndarray:
    """``smallest_connected`` for a symmetric matrix with a true diagonal, without listing all of a dense one."""
    vertices = np.arange(len(adjacent))
    root = label_components_from_edges(len(vertices), vertices, adjacent.argmax(axis=1))
    left, right = np.nonzero(adjacent & (root[:, None] < root))
    return label_components_from_edges(len(vertices), root[left], root[right])[root]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Re-cut batches that are sorted by ``key`` so that no group is split. The groups must be of bounded size.

    This serves thousands of small groups with one call, where ``applyInArrow`` would make a call for each.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = int(find_run_boundaries(batch[key].to_numpy())[-2])
        if last_group:
            yield pa.concat_batches([*pending, batch[:last_group]])
            pending = []
        pending.append(batch[last_group:])
    if pending:
        yield pa.concat_batches(pending)


def buffer_to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The raw bytes of ``values`` as one binary cell for each pair of consecutive bounds."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary cell."""
    return buffer_to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one array cell."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def binary_array_to_buffer(
    cells: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of binary or string cells without nulls: the inverse of ``binary_pieces``."""
    cells = cells.cast(pa.large_binary())
    cells = cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells
    _, offsets, content = cells.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        cells.offset : cells.offset + len(cells) + 1
    ]
    values = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def min_byte_width(largest: int) -> int:
    """The width that holds every integer from 0 to ``largest``."""
    return max(1, (int(largest).bit_length() + 7) // 8)


def narrow_integers(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bytes of each integer, as one opaque element."""
    return (
        np.ascontiguousarray(
            values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        )
        .view(f"V{width}")
        .ravel()
    )


def widen_integers(narrow: np.ndarray) -> np.ndarray:
    """The integers that ``narrowed`` elements stand for."""
    values = np.zeros((len(narrow), 8), np.uint8)
    values[:, : narrow.itemsize] = narrow.view(np.uint8).reshape(-1, narrow.itemsize)
    return values.view("<i8").ravel()


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers. Bytes of equal significance are laid together, which suits small values."""
    width = min_byte_width(values.max(initial=0))
    planes = narrow_integers(values, width).view(np.uint8).reshape(-1, width).T
    return np.array([width, len(values)], "<i8").tobytes() + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def unpack_integers(content: bytes) -> np.ndarray:
    """The inverse of ``packed``."""
    width, size = np.frombuffer(content, "<i8", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(content[16:], width * size, "zstd"), np.uint8
    ).reshape(width, size)
    return sum(
        plane.astype(np.int64) << 8 * place for place, plane in enumerate(planes)
    )
