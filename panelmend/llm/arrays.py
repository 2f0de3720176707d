"""NumPy helpers for ragged arrays stored as flat values and offsets. Segment i spans `offsets[i]:offsets[i + 1]`."""

import numpy as np

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_32_BITS_MASK = 2**32 - 1
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given spans."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_reduce(
    operation: np.ufunc,
    values: np.ndarray,
    offsets: np.ndarray,
    dtype: type | None = None,
) -> np.ndarray:
    """Reduce each segment to a single value. Empty segments yield 0."""
    non_empty = offsets[:-1] < offsets[1:]
    reduced = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    reduced[non_empty] = operation.reduceat(
        values, offsets[:-1][non_empty], dtype=reduced.dtype
    )
    return reduced


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array."""
    return segment_reduce(np.add, values, offsets, np.int64)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the maximal runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to evenly distributed 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span's contents, reading eight bytes at a time."""
    starts = starts * data.itemsize
    lengths = lengths * data.itemsize
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    unaligned_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    n_blocks = (lengths + 7) >> 3
    offsets = lengths_to_offsets(n_blocks)
    bytes_read = 8 * (np.arange(offsets[-1]) - np.repeat(offsets[:-1], n_blocks))
    bytes_left = np.repeat(lengths, n_blocks) - bytes_read
    blocks = (
        unaligned_view[np.repeat(starts, n_blocks) + bytes_read]
        & _BYTE_PREFIX_MASKS[np.minimum(bytes_left, 8)]
    )
    return segment_reduce(
        np.add, mix(blocks + bytes_left.view(np.uint64) * GOLDEN_RATIO_64), offsets
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each window of `size` consecutive hashes, indexed by start position, in about log2(size) passes."""
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        hashes ^= hashes >> 29
        current_size += step
    return hashes


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of `width` hashes, comparing only the upper 32 bits."""
    min_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        current_width += step
    return (min_keys & LOW_32_BITS_MASK).view(np.int64)
