"""Vectorized helpers that represent batches of text as flat NumPy arrays of bytes, tokens and hashes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the end offset."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets. Inverse of `to_utf8_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` 64-bit values. The result is indexed by window start."""
    result = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for offset in range(width):
        result = mix64(result ^ values[offset : offset + len(result)])
    return result


def to_struct_lists(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group flat field arrays into one list of structs per row. `row_indices` must be sorted ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


@dataclass(frozen=True)
class Tokens:
    """Ordered tokens of a batch of texts, dictionary-encoded so string operations run once, on `distinct`."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    code: np.ndarray
    distinct: pa.Array


def tokenize(data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray) -> Tokens:
    """Split each text into maximal runs of bytes of the same class. Class 0 marks separators, which are dropped."""
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[run_offsets[:-1]])
    encoded = from_utf8_buffer(data, run_offsets).take(token_runs).dictionary_encode()
    starts = run_offsets[token_runs]
    row_indices = segment_ids(np.diff(np.searchsorted(starts, offsets)))
    return Tokens(
        row_indices,
        starts,
        run_offsets[token_runs + 1],
        encoded.indices.to_numpy(),
        encoded.dictionary.cast(pa.large_string()),
    )


def code_points(
    data: np.ndarray, origins: np.ndarray, *offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert each array of byte offsets to code point offsets, relative to the byte offsets in `origins`."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    base = origins - np.searchsorted(continuations, origins)
    return [
        offset - np.searchsorted(continuations, offset) - base for offset in offsets
    ]
