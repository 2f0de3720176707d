"""Shingling, MinHash signatures, and an inverted-index similarity join within one tile of documents."""

from fractions import Fraction
from itertools import accumulate
from math import comb
from typing import NamedTuple

import numpy as np

from panelmend.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_spans,
    mix,
    lengths_to_offsets,
    ranges,
    segment_reduce,
    segment_sum,
)
from panelmend.llm.texts import Texts

_ASCII_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LISTS_PER_SKIP = 16
_BATCH_GROWTH = 8


class NearDuplicateOptions(NamedTuple):
    """Similarity settings and per-task size limits for near-duplicate detection.

    Two documents are linked if the Jaccard similarity of their `shingle_words`-word shingle sets is at least
    `similarity`. `miss_rate` bounds the MinHash false negative rate at that threshold; more similar pairs are missed
    far less often. A block holds about `block_documents` documents or `block_shingles` shingles, whichever is less.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    n_coordinates: int = 64
    miss_rate: float = 1e-7
    block_documents: int = 1_000
    block_shingles: int = 500_000

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    @property
    def matches(self) -> int:
        return match_threshold(self.n_coordinates, self.similarity, self.miss_rate)


def shingle_sets(texts: Texts, n_words: int) -> Texts:
    """Return each text's distinct shingles as sorted 64-bit hashes. Texts of 1 to `n_words` words give one shingle."""
    words = texts.words()
    counts = np.diff(words.offsets)
    # Zero padding between texts completes the shingles of short texts.
    hashes = np.zeros(words.offsets[-1] + n_words * texts.n_texts, np.uint64)
    text_starts = words.offsets[:-1] + n_words * np.arange(texts.n_texts)
    hashes[ranges(text_starts, counts)] = hash_spans(
        _ASCII_LOWER_CASE.take(texts.data), words.starts, words.lengths
    )

    counts = np.maximum(counts - n_words + 1, counts > 0)
    starts = ranges(text_starts, counts)
    offsets = lengths_to_offsets(counts)
    shingles = np.zeros(len(starts), np.uint64)
    for shift in range(n_words):
        shingles = mix(shingles ^ hashes[shift:].take(starts))
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = Texts(shingles, offsets).edges()[:-1]
    is_first[1:] |= shingles[1:] != shingles[:-1]
    return Texts(shingles[is_first], lengths_to_offsets(segment_sum(is_first, offsets)))


def hash_shingle_sets(sets: Texts) -> Texts:
    """Return a 128-bit digest of each shingle set."""
    sums = [
        segment_reduce(np.add, hashes, sets.offsets)
        for hashes in (sets.data, mix(sets.data))
    ]
    return Texts(np.stack(sums, axis=1).ravel(), 2 * np.arange(sets.n_texts + 1))


def minhash_signatures(sets: Texts, n_coordinates: int) -> np.ndarray:
    """Return one signature row per set, where each entry is a hash of the (coordinate, MinHash value) pair."""
    multipliers = mix(np.arange(n_coordinates)) | 1
    min_hashes = [
        segment_reduce(np.minimum, sets.data * multiplier, sets.offsets)
        for multiplier in multipliers
    ]
    return mix(np.stack(min_hashes, axis=1) + multipliers * GOLDEN_RATIO_64).view(
        np.int64
    )


def match_threshold(n_coordinates: int, similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold whose false negative rate at `similarity` is at most `miss_rate`."""
    binomial_pmf = (
        comb(n_coordinates, n) * similarity**n * (1 - similarity) ** (n_coordinates - n)
        for n in range(n_coordinates)
    )
    return max(1, sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf)))


class TileJoin:
    """Similarity join within one tile. Pairs are never materialized, and already connected documents are skipped.

    Documents are indexed by each entry of their signatures. `in_prefix` marks the entries whose posting lists are
    merged to generate candidates. The other, longer lists are only probed by binary search, never fully scanned.
    """

    def __init__(
        self,
        sets: Texts,
        signatures: np.ndarray,
        in_prefix: np.ndarray,
        min_matches: int,
        similarity: Fraction,
    ):
        self._sets = sets
        self._sizes = sets.lengths
        self._in_prefix = in_prefix
        self._matches = min_matches
        self._similarity = similarity
        n_docs = sets.n_texts
        self._lists = (
            np.unique(signatures, return_inverse=True)[1].reshape(signatures.shape)
            * n_docs
        )
        postings = self._lists + np.arange(n_docs)[:, None]
        self._postings = np.sort(postings, axis=None)
        self._prefix_postings = np.sort(postings[in_prefix])
        unique_shingles, self._shingles = np.unique(sets.data, return_inverse=True)
        self._is_own = np.zeros(len(unique_shingles), bool)

    def components(self, labels: np.ndarray, n_left: int) -> np.ndarray:
        """Return a copy of `labels` with the components of linked documents merged.

        If `n_left` is nonzero, only search for links between the first `n_left` documents and the rest.
        """
        labels = labels.copy()
        for doc in range(max(n_left, 1), len(labels)):
            candidates = self._merge_prefix_lists(doc, n_left or doc)
            batch_size = _BATCH_GROWTH
            while len(candidates := candidates[labels[candidates] != labels[doc]]):
                linked = self._confirm(
                    doc, self._skip_through_lists(doc, np.sort(candidates[:batch_size]))
                )
                if len(linked):
                    labels[np.isin(labels, labels[linked])] = labels[doc]
                candidates = candidates[batch_size:]
                batch_size = batch_size * _BATCH_GROWTH
        return labels

    def absent_from(self, selection: np.ndarray) -> np.ndarray:
        """Return a mask over all documents' shingles, true where a shingle is not among the selected ones."""
        is_absent = np.ones(len(self._is_own), bool)
        is_absent[self._shingles[selection]] = False
        return is_absent[self._shingles]

    def _merge_prefix_lists(self, doc: int, n_earlier: int) -> np.ndarray:
        """Return earlier documents that share a prefix entry and pass the size filter, most collisions first."""
        list_keys = self._lists[doc, self._in_prefix[doc]]
        starts, ends = np.searchsorted(
            self._prefix_postings, [list_keys, list_keys + n_earlier]
        )
        collisions = np.bincount(
            self._prefix_postings[ranges(starts, ends - starts)] % len(self._sizes)
        )
        candidates = np.flatnonzero(collisions)
        sizes = self._sizes[candidates]
        doc_size = self._sizes[doc]
        candidates = candidates[
            self._is_similar(np.minimum(sizes, doc_size), np.maximum(sizes, doc_size))
        ]
        return candidates[np.argsort(-collisions[candidates], kind="stable")]

    def _skip_through_lists(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates that meet the collision threshold, pruning each as soon as it can no longer reach it."""
        list_keys = self._lists[doc]
        misses = np.zeros(len(candidates), np.int64)
        for start in range(0, len(list_keys), _LISTS_PER_SKIP):
            probe_keys = list_keys[start : start + _LISTS_PER_SKIP, None] + candidates
            misses += (
                self._postings[np.searchsorted(self._postings, probe_keys)]
                != probe_keys
            ).sum(axis=0)
            is_viable = misses <= len(list_keys) - self._matches
            candidates = candidates[is_viable]
            misses = misses[is_viable]
        return candidates

    def _confirm(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        doc_shingles = self._shingles[
            self._sets.offsets[doc] : self._sets.offsets[doc + 1]
        ]
        sizes = self._sizes[candidates]
        self._is_own[doc_shingles] = True
        is_shared = self._is_own.take(
            self._shingles.take(ranges(self._sets.offsets[candidates], sizes))
        )
        self._is_own[doc_shingles] = False
        n_shared = segment_sum(is_shared, lengths_to_offsets(sizes))
        return candidates[
            self._is_similar(n_shared, sizes + len(doc_shingles) - n_shared)
        ]

    def _is_similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            self._similarity.denominator * intersection
            >= self._similarity.numerator * union
        )
