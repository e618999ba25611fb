"""NumPy and Arrow helpers for batches of texts stored as contiguous segments of a flat array."""

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_segments(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def search_sorted_keys(
    keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted `keys` for each target, returning the indices and a mask of exact matches."""
    if not len(keys):
        return np.zeros(len(targets), np.int64), np.zeros(len(targets), bool)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return indices, keys[indices] == targets


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `width` 64-bit hashes in O(log width) passes."""
    if width == 1 or len(hashes) < width:
        return hashes[: max(len(hashes) - width + 1, 0)]
    suffix_width = 1 if width % 2 else width // 2
    prefix_hashes = window_hashes(hashes, width - suffix_width)
    combined = prefix_hashes[:-suffix_width] * np.uint64(
        pow(_HASH_BASE, suffix_width, 2**64)
    )
    combined += (hashes if width % 2 else prefix_hashes)[width - suffix_width :]
    return combined


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the spans and merge overlapping or adjacent ones within each segment."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order].astype(np.int64)
    max_ends = np.maximum.accumulate(ends[order].astype(np.int64))
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        np.diff(find_segments(bounds, starts)) > 0
    )
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside the spans, which must be sorted and non-overlapping."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return sums


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their segment bounds, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds one segment's raw bytes."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
