"""Suffix array construction by prefix doubling, and longest previous factor (LPF) computation."""

import numpy as np

_PACKED_BYTES = 4


class SuffixArray:
    """The suffixes of `data` at `starts`, sorted by their first `depth` bytes. Each must have at least `depth` bytes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, depth: int):
        self._starts, self._depth = starts, depth
        # For each width 1, 2, 4, ..., order-preserving ranks of the substring of that width at every position.
        self._names = {1: np.append(data, 0).astype(np.uint32)}
        width = 1
        while 2 * width <= depth:
            ranks = self._names[width]
            pairs = _pack_pairs(
                ranks, np.append(ranks[width:], np.zeros(width, np.uint32))
            )
            width *= 2
            self._names[width] = (
                pairs.astype(np.uint32)
                if width < _PACKED_BYTES
                else _dense_ranks(pairs)
            )
        ranks = self._names[width]
        self.order = _stable_argsort(
            _pack_pairs(ranks[starts], ranks[starts + depth - width])
        )

    def longest_previous_factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's longest common prefix length (up to `depth`) with an earlier one, and that one's index.

        The best earlier match is the nearest suffix with a smaller position on either side in suffix order.
        """
        last = len(self.order) - 1
        lengths = np.zeros(last + 1, np.int64)
        sources = np.full(last + 1, -1)
        for nearest in (
            previous_smaller_indices(self.order),
            last - previous_smaller_indices(self.order[::-1])[::-1],
        ):
            exists = (0 <= nearest) & (nearest <= last)
            later = self.order[exists]
            earlier = self.order[nearest[exists]]
            lcp = self._common_prefixes(self._starts[later], self._starts[earlier])
            is_longer = lcp > lengths[later]
            lengths[later[is_longer]], sources[later[is_longer]] = (
                lcp[is_longer],
                earlier[is_longer],
            )
        return lengths, sources

    def _common_prefixes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        lcp = np.zeros(len(first), np.int64)
        for width, ranks in reversed(self._names.items()):
            is_equal = ranks.take(first + lcp) == ranks.take(second + lcp)
            lcp += width * (is_equal & (lcp + width <= self._depth))
        return lcp


def previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each value, or -1. Values must be non-negative."""
    # Sparse table: minima[level][i] is the minimum of the 2 ** level values before index i, or -1 if there are fewer.
    minima = [np.append(-1, values).astype(np.int32)]
    while (width := 2 ** (len(minima) - 1)) < len(values):
        next_level = minima[-1].copy()
        np.minimum(next_level[width:], minima[-1][:-width], out=next_level[width:])
        minima.append(next_level)
    values, left_bounds = minima[0][1:], np.arange(len(values))
    for level in reversed(range(len(minima))):
        left_bounds -= (minima[level].take(left_bounds) >= values) * 2**level
    return left_bounds - 1


def _pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << int(second.max(initial=0)).bit_length() | second


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort. If key and index pack into one int64, use a plain sort, which is three times as fast."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & 2**index_bits - 1


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = _stable_argsort(keys)
    ranks = np.zeros(len(keys), np.uint32)
    ranks[order[1:]] = np.cumsum(np.diff(keys.take(order)) != 0, dtype=np.uint32)
    return ranks
