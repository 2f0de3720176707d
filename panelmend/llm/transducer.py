"""A lazily compiled deterministic transducer, vectorized across input chunks."""

from collections.abc import Callable, Hashable
from typing import NamedTuple

import numpy as np

from panelmend.llm.arrays import GOLDEN_RATIO_64, LOW_32_BITS_MASK, ranges
from panelmend.llm.texts import Texts

CHUNK_SYMBOLS = 64
_START, _FREE = 0, -1

TransitionRule = Callable[[Hashable, int], tuple[Hashable, int, int]]


class ScanResult(NamedTuple):
    """Cumulative token counts before each chunk and after the last, and each symbol's transition label."""

    emitted: np.ndarray
    labels: np.ndarray


class Transducer:
    """A transducer whose `rule(state, symbol)` returns the next state, the number of tokens emitted and a label.

    Each transition is computed on first use and cached in a hash table of `2 ** table_bits` slots. A table that fills
    up is cleared and rebuilt, which bounds memory use without affecting results.
    """

    def __init__(self, rule: TransitionRule, start: Hashable, table_bits: int = 21):
        self._rule = rule
        self._start = start
        self._table_bits = table_bits
        self._states: list[Hashable] = []

    def scan(self, symbols: np.ndarray) -> ScanResult:
        """Scan `symbols` from the start state, processing chunks in parallel. Requires a whole number of chunks.

        Each chunk becomes a map from its possible entry states to an exit state and a token count. A prefix scan
        composes these maps to get each chunk's actual entry state and the cumulative count.
        """
        if not len(symbols):
            return ScanResult(np.zeros(1, np.int64), np.zeros(0, np.int32))
        if not 0 < len(self._states) <= 2**self._table_bits // 8:
            self._states, self._numbers = [self._start], {self._start: _START}
            self._empty_table(self._table_bits)

        unique_chunks, chunk_ids = Texts(
            symbols, np.arange(0, len(symbols) + 1, CHUNK_SYMBOLS)
        ).distinct()
        entries, exits, counts, labels = self._explore(
            unique_chunks.data.reshape(-1, CHUNK_SYMBOLS), chunk_ids
        )

        # A state at a chunk boundary is identified by its index among the previous chunk's exit states.
        unique_exits = np.unique(exits)
        exit_offsets = np.searchsorted(
            unique_exits, np.arange(unique_chunks.n_texts + 1) << 32
        )
        n_exits = np.diff(exit_offsets)
        previous_ids = chunk_ids[:-1, None]
        states = np.full((len(chunk_ids), n_exits.max()), _START)
        exit_indices = np.minimum(np.arange(states.shape[1]), n_exits[previous_ids] - 1)
        states[1:] = (
            unique_exits[exit_offsets[previous_ids] + exit_indices] & LOW_32_BITS_MASK
        )
        order = np.argsort(entries)
        runs = order[np.searchsorted(entries[order], chunk_ids[:, None] << 32 | states)]
        next_states = np.searchsorted(unique_exits, exits) - exit_offsets[exits >> 32]

        end_states, emitted = prefix_scan_state_maps(next_states[runs], counts[runs])
        selected_runs = runs[
            np.arange(len(chunk_ids)), np.append(0, end_states[:-1, 0])
        ]
        return ScanResult(np.append(0, emitted[:, 0]), labels[selected_runs].ravel())

    def _explore(
        self, unique_chunks: np.ndarray, chunk_ids: np.ndarray
    ) -> list[np.ndarray]:
        """Run each distinct chunk from the start state and from every possible exit state of its predecessors.

        Entries and exits pack the chunk id into the high 32 bits and the state into the low 32 bits.
        """
        adjacent_pairs = np.unique(chunk_ids[:-1] << 32 | chunk_ids[1:])
        successor_offsets = np.searchsorted(
            adjacent_pairs, np.arange(len(unique_chunks) + 1) << 32
        )
        explored = []
        entries = np.arange(len(unique_chunks)) << 32 | _START
        while len(entries):
            current_ids = entries >> 32
            states, counts, labels = self._run(
                unique_chunks[current_ids], entries & LOW_32_BITS_MASK
            )
            explored.append((entries, current_ids << 32 | states, counts, labels))
            n_successors = (
                successor_offsets[current_ids + 1] - successor_offsets[current_ids]
            )
            successors = (
                adjacent_pairs[ranges(successor_offsets[current_ids], n_successors)]
                & LOW_32_BITS_MASK
            )
            visited = np.concatenate([run[0] for run in explored])
            entries = np.setdiff1d(
                successors << 32 | np.repeat(states, n_successors), visited
            )
        return [np.concatenate(column) for column in zip(*explored)]

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = np.zeros(len(chunks), np.int64)
        labels = np.empty(chunks.T.shape, np.int32)
        for position, symbols in enumerate(np.ascontiguousarray(chunks.T)):
            transitions = self._look_up(states << 16 | symbols)
            states = transitions >> 36
            counts += transitions >> 24 & 0xFFF
            labels[position] = transitions & 0xFFFFFF
        return states, counts, labels.T

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the packed transition for each (state, symbol) key: next state, 12-bit count and 24-bit label."""
        if 2 * (self._n_transitions + len(keys)) > len(self._table):
            self._empty_table(max(self._table_bits, (4 * len(keys)).bit_length()))
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 32).view(np.int64) & len(
            self._table
        ) - 1
        entries = self._table.take(slots, axis=0)
        misses = probing = np.flatnonzero(entries[:, 0] != keys)
        while len(probing):
            uncached = probing[self._table[slots[probing], 0] == _FREE]
            for slot, key in dict(
                zip(slots[uncached].tolist(), keys[uncached].tolist())
            ).items():
                self._table[slot] = key, self._compile(key)
            probing = probing[self._table[slots[probing], 0] != keys[probing]]
            slots[probing] = (slots[probing] + 1) % len(self._table)
        entries[misses, 1] = self._table[slots[misses], 1]
        return entries[:, 1]

    def _compile(self, key: int) -> int:
        state, count, label = self._rule(self._states[key >> 16], key & 0xFFFF)
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        self._n_transitions += 1
        return state_id << 36 | count << 24 | label

    def _empty_table(self, bits: int) -> None:
        self._table, self._n_transitions = np.full((2**bits, 2), _FREE), 0


def prefix_scan_state_maps(
    next_states: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose state maps with an inclusive parallel prefix scan, in log2(n) steps.

    Map i takes state s to `next_states[i, s]` and emits `counts[i, s]`. Row i of the result composes maps 0 to i.
    """
    next_states = next_states.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(next_states):
        intermediate_states = next_states[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], intermediate_states, axis=1
        )
        next_states[stride:] = np.take_along_axis(
            next_states[stride:], intermediate_states, axis=1
        )
        stride *= 2
    return next_states, counts
