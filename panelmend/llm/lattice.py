"""Build the tokenization lattice for a batch of texts and sample segmentations without replacement."""

import heapq
from bisect import bisect_right
from collections.abc import Callable, Mapping
from itertools import count, pairwise
from math import exp, expm1, inf, log, log1p, nextafter
from random import Random
from typing import NamedTuple

import numpy as np

from panelmend.llm.arrays import mix, lengths_to_offsets, segment_ids, run_offsets
from panelmend.llm.texts import Texts

_RANDOM_BITS = 32
# Minimum edge cost at nodes with several outgoing edges, so rounding never makes the alternatives unreachable.
_MIN_COST = 1e-12
# One vectorized step costs about as much as one scalar step for each of this many words.
_FEW_WORDS = 32


class PieceTrie:
    """Double-array byte trie of vocabulary pieces. Each child is at `base[node] + byte` and records its parent."""

    def __init__(
        self, ids: Mapping[bytes, int], weights: np.ndarray, byte_ids: np.ndarray
    ):
        self.weights, self.byte_ids = weights, byte_ids
        self.joins = np.zeros((256, 256), bool)
        children_by_prefix: dict[bytes, set[int]] = {}
        for piece in ids:
            for length in range(len(piece)):
                children_by_prefix.setdefault(piece[:length], set()).add(piece[length])
            self.joins[list(piece[:-1]), list(piece[1:])] = True

        size = 512 + sum(
            max(children) - min(children) + 1
            for children in children_by_prefix.values()
        )
        self.base, self.parent, self.piece = np.zeros(size, np.int32), *np.full(
            (2, size), -1, np.int32
        )
        nodes, next_free = {b"": 0}, 256
        for prefix, children in children_by_prefix.items():
            self.base[nodes[prefix]] = base = next_free - min(children)
            next_free = base + max(children) + 1
            for byte in children:
                nodes[child := prefix + bytes([byte])] = base + byte
                self.parent[base + byte], self.piece[base + byte] = nodes[
                    prefix
                ], ids.get(child, -1)

    def matches(
        self, texts: Texts, bytes_left: np.ndarray
    ) -> list[tuple[np.ndarray, int, np.ndarray]]:
        """Return all piece matches as (starts, length, ids) batches, with byte fallback for unknown characters."""
        is_start = texts.starts_character()
        starts = np.flatnonzero(is_start)
        length = 0
        batches = []
        char_lengths = np.zeros(len(is_start), np.int64)
        is_covered = np.zeros(len(is_start), bool)
        char_lengths[starts] = np.diff(starts, append=len(is_start))
        nodes = np.zeros(len(starts), np.int32)
        while len(starts):
            children = self.base.take(nodes) + texts.data.take(
                starts + length, mode="clip"
            )
            active = np.flatnonzero(
                (self.parent.take(children) == nodes)
                & (bytes_left.take(starts) > length)
            )
            starts = starts.take(active)
            nodes = children.take(active)
            length = length + 1
            terminal = np.flatnonzero(self.piece.take(nodes) >= 0)
            batches.append(
                (starts.take(terminal), length, self.piece.take(nodes.take(terminal)))
            )
            is_covered[batches[-1][0][char_lengths.take(batches[-1][0]) == length]] = (
                True
            )
        uncovered = np.flatnonzero(np.repeat(~is_covered, char_lengths))
        return [
            *reversed(batches),
            (uncovered, 1, self.byte_ids[texts.data[uncovered]]),
        ]


class SegmentationSample(NamedTuple):
    """A sampled segmentation: its token ids, log probability and log inclusion probability."""

    ids: np.ndarray
    log_probability: float
    inclusion_score: float


class _Path(NamedTuple):
    """A complete segmentation: its edges, their start offsets in the batch, and the prefix sums of their costs."""

    edges: np.ndarray
    starts: np.ndarray
    costs: np.ndarray


class Lattice:
    """Segmentation lattice in which a path's probability is proportional to exp(sum of its piece weights).

    Texts are split into *words* at byte boundaries that no piece spans; each distinct word has its own nodes and edges.
    An edge's *cost* is its negative log probability marginalized over all continuations, an exact heuristic for A*.
    """

    def __init__(self, trie: PieceTrie, texts: Texts):
        is_boundary = texts.edges()
        byte_pairs = texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        is_boundary[1:-1] |= ~trie.joins.take(byte_pairs) & texts.starts_character()[1:]
        self._text_offsets = texts.offsets
        self._word_offsets = np.flatnonzero(is_boundary)
        words, word_ids = Texts(texts.data, self._word_offsets).distinct()
        bytes_left = np.repeat(words.offsets[1:], words.lengths) - np.arange(
            len(words.data)
        )
        matches = trie.matches(words, bytes_left)
        n_matches = np.bincount(np.concatenate([starts for starts, _, _ in matches]))

        # Number nodes by their distance from the end of the word. All words share one end node, numbered last.
        order = np.flatnonzero(n_matches)
        order = order[
            np.argsort(
                bytes_left[order].astype(np.min_scalar_type(bytes_left.max(initial=0))),
                stable=True,
            )
        ]
        self._end = len(order)
        node_at = np.zeros(len(words.data) + 1, np.int64)
        n_edges = n_matches.take(order)
        node_at[order] = np.arange(len(order))
        self._first_nodes = node_at[words.offsets[word_ids]]
        target_at = np.where(words.edges(), self._end, node_at)

        self._first_edge = lengths_to_offsets(n_edges)
        self.ids, self._targets, self._lengths = np.zeros(
            (3, self._first_edge[-1]), np.int32
        )
        next_edge = self._first_edge.take(node_at)
        for starts, length, ids in matches:
            edges = next_edge.take(starts)
            self.ids[edges], self._targets[edges], self._lengths[edges] = (
                ids,
                target_at.take(starts + length),
                length,
            )
            next_edge[starts] = edges + 1
        self._weigh(
            trie.weights.take(self.ids), n_edges, run_offsets(bytes_left.take(order))
        )

    def sample(
        self, seeds: np.ndarray, n_samples: int
    ) -> list[list[SegmentationSample]]:
        """Return `n_samples` distinct segmentations per text, or all of them if there are fewer, in sampling order."""
        walks = [
            self._walk(mix(mix(seeds) + sample_idx)) for sample_idx in range(n_samples)
        ]
        return [
            self._search(text_walks, Random(seed))
            for seed, *text_walks in zip(mix(seeds).tolist(), *walks)
        ]

    def _weigh(
        self, weights: np.ndarray, n_edges: np.ndarray, level_offsets: np.ndarray
    ) -> None:
        """Run the backward algorithm level by level, then compute each edge's cost and cumulative sampling bound."""
        log_sums = np.zeros(self._end + 1)
        first_edge = self._first_edge
        for first, end in pairwise(level_offsets.tolist()):
            edges = slice(first_edge[first], first_edge[end])
            weights[edges] += log_sums.take(self._targets[edges])
            log_sums[first:end] = np.logaddexp.reduceat(
                weights[edges], first_edge[first:end] - edges.start
            )
        min_costs = np.repeat(np.where(n_edges > 1, _MIN_COST, 0), n_edges)
        self._costs = np.maximum(np.repeat(log_sums[:-1], n_edges) - weights, min_costs)
        # Integer sums are exact, so a sample does not depend on the other words in the batch.
        cumulative = lengths_to_offsets(
            (np.exp(-self._costs) * 2**_RANDOM_BITS).astype(np.int64)
        )
        self._limits = cumulative[1:] - np.repeat(
            cumulative.take(first_edge[:-1]), n_edges
        )
        self._limits[first_edge[1:] - 1] = 2**_RANDOM_BITS

    def _walk(self, seeds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sample one independent path per text as (edges, starts), vectorized across words until few remain."""
        edge_at = np.full(self._text_offsets[-1], -1, np.int32)
        positions, nodes = self._word_offsets[:-1], self._first_nodes
        text_ids = segment_ids(np.searchsorted(positions, self._text_offsets))
        salts = (seeds.view(np.int64) - self._text_offsets[:-1]).take(text_ids)
        while len(positions) > _FEW_WORDS:
            draws, edges = _hash_to_uniform(salts + positions), self._first_edge.take(
                nodes
            )
            pending = np.flatnonzero(draws >= self._limits.take(edges))
            while len(pending):
                edges[pending] = next_edges = edges.take(pending) + 1
                pending = pending.compress(
                    draws.take(pending) >= self._limits.take(next_edges)
                )
            edge_at[positions], nodes = edges, self._targets.take(edges)
            active = np.flatnonzero(nodes != self._end)
            positions, nodes, salts = (
                arr.take(active)
                for arr in (positions + self._lengths.take(edges), nodes, salts)
            )
        word_ends = self._word_offsets.take(
            self._word_offsets.searchsorted(positions, side="right")
        )
        for position, end, node, salt in zip(
            positions, word_ends, nodes.tolist(), salts
        ):
            edges = self._rest_of_word(
                node, _hash_to_uniform(salt + np.arange(position, end)).item
            )
            edge_at[position + lengths_to_offsets(self._lengths[edges])[:-1]] = edges
        starts = np.flatnonzero(edge_at >= 0)
        edges, path_offsets = (
            edge_at.take(starts),
            np.searchsorted(starts, self._text_offsets).tolist(),
        )
        return [
            (edges[first:end], starts[first:end])
            for first, end in pairwise(path_offsets)
        ]

    def _search(
        self, walks: list[tuple[np.ndarray, np.ndarray]], rng: Random
    ) -> list[SegmentationSample]:
        """Run Gumbel top-k sampling with A*: return the segmentations with the highest perturbed log probabilities.

        Each queue entry represents the segmentations that deviate from an emitted path, either within a range of steps
        or at one step via a given edge. Its key is their exact maximum perturbed value. The argmax of such a set is an
        ordinary sample from it, built from `walks`; the remainder is requeued with that key as its upper bound.
        """
        queue = []
        tiebreaker = count()
        paths = [self._path(*walks[0])]

        def push(cost: float, bound: float, *payload: object) -> None:
            heapq.heappush(
                queue,
                (
                    -_truncate_gumbel(_sample_gumbel(rng) - cost, bound),
                    next(tiebreaker),
                    *payload,
                ),
            )

        def push_range(path: _Path, first: int, end: int, bound: float) -> None:
            if (start_cost := path.costs.item(first)) < (
                end_cost := path.costs.item(end)
            ):
                push(
                    start_cost - log(-expm1(start_cost - end_cost)),
                    bound,
                    path,
                    first,
                    end,
                    None,
                )

        push_range(paths[0], 0, len(paths[0].edges), _sample_gumbel(rng))
        while queue and len(paths) < len(walks):
            key, _, path, first, end, edge = heapq.heappop(queue)
            step = first
            if edge is None:
                step = _sample_deviation_step(path.costs, first, end, rng)
                node = (
                    self._first_edge.searchsorted(
                        path_edge := path.edges.item(step), side="right"
                    )
                    - 1
                )
                alt_costs = {
                    alt: self._costs.item(alt)
                    for alt in self._edges_of(node)
                    if alt != path_edge
                }
                del alt_costs[
                    edge := max(
                        alt_costs, key=lambda alt: _sample_gumbel(rng) - alt_costs[alt]
                    )
                ]
                for alt, cost in alt_costs.items():
                    push(path.costs.item(step) + cost, -key, path, step, step + 1, alt)
                push_range(path, first, step, -key)
                push_range(path, step + 1, end, -key)
            paths.append(self._branch_off(path, step, edge, walks[len(paths)], rng))
            push_range(paths[-1], step + 1, len(paths[-1].edges), -key)

        threshold = -queue[0][0] if queue else -inf
        log_probs = [-path.costs.item(-1) for path in paths]
        return [
            SegmentationSample(
                self.ids.take(path.edges), p, _log_inclusion_probability(p - threshold)
            )
            for path, p in zip(paths, log_probs)
        ]

    def _branch_off(
        self,
        path: _Path,
        step: int,
        edge: int,
        walk: tuple[np.ndarray, ...],
        rng: Random,
    ) -> _Path:
        """Follow `path` up to `step`, take `edge`, sample the rest of that word, and append later words from `walk`."""
        edges = [
            edge,
            *self._rest_of_word(
                self._targets.item(edge), lambda _: rng.getrandbits(_RANDOM_BITS)
            ),
        ]
        offsets = path.starts[step] + lengths_to_offsets(self._lengths[edges])
        suffix_edges, suffix_starts = (
            arr[walk[1].searchsorted(offsets[-1]) :] for arr in walk
        )
        starts = np.concatenate([path.starts[:step], offsets[:-1], suffix_starts])
        return self._path(
            np.concatenate([path.edges[:step], edges, suffix_edges]), starts
        )

    def _rest_of_word(self, node: int, draw_at: Callable[[int], int]) -> list[int]:
        """Sample edges from `node` to the end of its word. `draw_at(n)` returns the random value to use n bytes in."""
        limits = memoryview(self._limits)
        first_edge = memoryview(self._first_edge)
        edges = []
        n_bytes = 0
        while node != self._end:
            edge = bisect_right(
                limits, draw_at(n_bytes), first_edge[node], first_edge[node + 1]
            )
            edges.append(edge)
            node = self._targets.item(edge)
            n_bytes = n_bytes + self._lengths.item(edge)
        return edges

    def _path(self, edges: np.ndarray, starts: np.ndarray) -> _Path:
        costs = np.zeros(len(edges) + 1)
        self._costs.take(edges).cumsum(out=costs[1:])
        return _Path(edges, starts, costs)

    def _edges_of(self, node: int) -> range:
        return range(self._first_edge.item(node), self._first_edge.item(node + 1))


def _hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    return (mix(keys) >> 64 - _RANDOM_BITS).view(np.int64)


def _sample_deviation_step(costs: np.ndarray, first: int, end: int, rng: Random) -> int:
    """Sample the step at which a segmentation deviates from a path, given that it does so in [first, end)."""
    start_cost = costs.item(first)
    end_cost = costs.item(end)
    sampled_cost = start_cost - log1p(rng.random() * expm1(start_cost - end_cost))
    return (
        int(costs.searchsorted(min(sampled_cost, nextafter(end_cost, 0)), side="right"))
        - 1
    )


def _sample_gumbel(rng: Random) -> float:
    return -log(-log((rng.getrandbits(52) + 0.5) / 2**52))


def _truncate_gumbel(gumbel: float, bound: float) -> float:
    """Convert a Gumbel sample into a truncated Gumbel sample with upper bound `bound`."""
    return min(gumbel, bound) - log1p(exp(-abs(gumbel - bound)))


def _log_inclusion_probability(margin: float) -> float:
    """Return the log probability that a Gumbel-perturbed value exceeds a threshold; `margin` is value - threshold."""
    return margin if margin < -30 else log(-expm1(-exp(min(margin, 30))))
