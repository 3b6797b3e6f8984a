"""NumPy views of Arrow string buffers, for vectorized processing of document batches."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 19

LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_SPAN = 64


class WordSpans(NamedTuple):
    """Byte ranges of words. The slice ``bounds[i]:bounds[i + 1]`` selects those of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def build_byte_classes(*byte_groups: Iterable[int]) -> np.ndarray:
    """Build a lookup table from each byte to its 1-based group number, or 0 if in no group."""
    byte_classes = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(byte_groups, 1):
        byte_classes[list(byte_values)] = class_id
    return byte_classes


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the text offsets into it."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over slices of whole texts, about ``target_bytes`` each, to limit task memory."""
    _, offsets = get_utf8_buffers(texts)
    starts = np.flatnonzero(mark_run_starts(offsets[:-1] // target_bytes)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending at the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 in bytes ``i`` to ``i + 7``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def find_words(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
) -> WordSpans:
    """Tokenize each text into maximal runs of one byte class, treating class 0 as a delimiter."""
    class_ids = byte_classes.take(data)
    is_boundary = np.append(mark_run_starts(class_ids), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids.take(boundaries[:-1]) != 0)
    starts = boundaries.take(word_runs)
    return WordSpans(
        starts, boundaries.take(word_runs + 1), np.searchsorted(starts, offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    uint64_view = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    sizes = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = sizes[pending] - offset
        chunk = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return mix64(hashes)


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy the byte ranges into an Arrow binary array."""
    view = memoryview(data)
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    # Copy to bytes: Arrow never releases a memoryview, which would keep all of ``data`` in memory.
    return pa.array([view[start:end].tobytes() for start, end in spans], pa.binary())


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
