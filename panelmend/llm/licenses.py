"""Detect license texts and notices: find candidates with winnowed fingerprints, then verify by banded alignment."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelmend.llm.arrays import ngram_hashes, hash_spans, sliding_window_argmin
from panelmend.llm.characters import DIGIT, CharacterTable, character_tables
from panelmend.llm.license_templates import STANDARD_TEMPLATES, Template
from panelmend.llm.tasks import Columns, broadcast_model, with_text_results
from panelmend.llm.texts import Spans, Texts

_MATCH, _MISMATCH, _GAP = 2, -1, -1
_PREFILTER_BITS = 20


class ScanOptions(NamedTuple):
    """Candidate generation and alignment settings for license scanning.

    A template is a candidate wherever a text contains `gram_words + window - 1` consecutive words of it, or all of it.
    The alignment may deviate up to `band` words from the fingerprint hits and must match at least `min_coverage` of
    the template.
    """

    min_coverage: float = 0.8
    gram_words: int = 3
    window: int = 3
    band: int = 8


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    options: ScanOptions = ScanOptions(),
    text_column: str = "text",
) -> DataFrame:
    """Add a `licenses` column listing all matches in the full text, ordered by position. Does not shuffle.

    Each match has the `license`, the `coverage` of the template's words, and zero-based `start` and `end` character
    offsets. Case, punctuation and whitespace are ignored. Among overlapping matches, the highest alignment score wins;
    ties are broken by higher coverage, then by template order.

    Null and empty texts have no matches. Rows are scanned independently, and empty input gives empty output. Other
    columns are preserved, except that an existing `licenses` column is replaced.
    """
    index = broadcast_model(
        docs.sparkSession, TemplateIndex(templates, options, character_tables())
    )

    def scan_batch(texts: Texts) -> Columns:
        return [index.value.matches(texts)]

    schema = "licenses array<struct<license: string, coverage: double, start: long, end: long>>"
    return with_text_results(docs, [text_column], scan_batch, schema)


class TemplateIndex:
    """Inverted index from winnowed fingerprints to (template, position). Its size depends only on the templates."""

    def __init__(
        self,
        templates: Sequence[Template],
        options: ScanOptions,
        char_table: CharacterTable,
    ):
        self._folded = np.where(char_table.kind >= DIGIT, char_table.lower, 0)
        self._options = options
        self._licenses = [template.license for template in templates]

        texts = Texts.of(
            pa.array([template.text for template in templates], pa.string())
        ).code_points()
        words, hashes = self._words(texts)
        is_required = (
            np.cumsum(texts.data == ord("[")) > np.cumsum(texts.data == ord("]"))
        )[words.starts]
        self._templates = []
        self._required = []
        self._postings = {}
        for template_id, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            if end - start < options.gram_words:
                raise ValueError(
                    f"A template of {self._licenses[template_id]} has fewer than {options.gram_words} words"
                )
            self._templates.append(hashes[start:end].tolist())
            self._required.append(np.flatnonzero(is_required[start:end]).tolist())
            ngrams = ngram_hashes(hashes[start:end], options.gram_words)
            for position in np.unique(
                sliding_window_argmin(ngrams, min(options.window, len(ngrams)))
            ).tolist():
                self._postings.setdefault(int(ngrams[position]), []).append(
                    (template_id, position)
                )
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[[ngram >> 64 - _PREFILTER_BITS for ngram in self._postings]] = True

    def matches(self, texts: Texts) -> list[list[tuple[str, float, int, int]]]:
        texts = texts.code_points()
        words, hashes = self._words(texts)
        ngrams = ngram_hashes(hashes, self._options.gram_words)
        hits = np.flatnonzero(self._sieve[ngrams >> 64 - _PREFILTER_BITS])
        diagonals = defaultdict(lambda: defaultdict(list))
        for hit, text_id in zip(
            hits.tolist(),
            (np.searchsorted(words.offsets, hits, side="right") - 1).tolist(),
        ):
            for template_id, position in self._postings.get(int(ngrams[hit]), ()):
                diagonals[text_id][template_id].append(
                    hit - int(words.offsets[text_id]) - position
                )

        results = [[] for _ in range(texts.n_texts)]
        for text_id, candidates in diagonals.items():
            word_slice = slice(*words.offsets[text_id : text_id + 2])
            starts = words.starts[word_slice] - texts.offsets[text_id]
            lengths = words.lengths[word_slice]
            is_covered = np.zeros(len(starts), bool)
            for _, coverage, template_id, first, last in sorted(
                self._aligned(hashes[word_slice], candidates), key=_alignment_sort_key
            ):
                if not is_covered[first : last + 1].any():
                    is_covered[first : last + 1] = True
                    start = int(starts[first])
                    end = int(starts[last] + lengths[last])
                    results[text_id].append(
                        (self._licenses[template_id], coverage, start, end)
                    )
            results[text_id].sort(key=lambda match: match[2])
        return results

    def _words(self, texts: Texts) -> tuple[Spans, np.ndarray]:
        normalized = self._folded.take(texts.data)
        words = texts.runs(normalized != 0)
        return words, hash_spans(normalized, words.starts, words.lengths)

    def _aligned(
        self, word_hashes: np.ndarray, candidates: dict[int, list[int]]
    ) -> Iterator[tuple]:
        """Yield (score, coverage, template id, first word, last word) for each qualifying alignment."""
        for template_id, diagonals in candidates.items():
            template, required = (
                self._templates[template_id],
                self._required[template_id],
            )
            band = min(self._options.band, len(template) // 3)
            for low, high in _cluster_diagonals(diagonals, len(template) // 2):
                start = max(0, low - band)
                region = word_hashes[
                    start : max(0, high + band + len(template))
                ].tolist()
                in_region = list(map(set(region).__contains__, template))
                max_coverage = sum(in_region) / len(template)
                if max_coverage < self._options.min_coverage or not all(
                    in_region[position] for position in required
                ):
                    continue
                score, matched = align(
                    template, region, low - band - start, high + band - start
                )
                coverage = len(matched) / len(template)
                if (
                    matched
                    and coverage >= self._options.min_coverage
                    and matched.keys() >= set(required)
                ):
                    yield score, coverage, template_id, start + min(
                        matched.values()
                    ), start + max(matched.values())


def align(
    template: Sequence, text: Sequence, low: int, high: int
) -> tuple[int, dict[int, int]]:
    """Run banded Smith-Waterman alignment, pairing template word i only with text words i + `low` to i + `high`.

    Return the best score and a mapping from each matched template position to its position in the text.
    """
    # Fast path: most licenses are copied verbatim, and an exact match already has the maximum score.
    for shift in range(max(0, low), high + 1):
        if text[shift : shift + len(template)] == template:
            return _MATCH * len(template), {
                row: row + shift for row in range(len(template))
            }

    scores: dict[tuple[int, int], int] = {}
    for row, word in enumerate(template):
        for column in range(max(0, row + low), min(len(text), row + high + 1)):
            diagonal_score = scores.get((row - 1, column - 1), 0) + (
                _MATCH if word == text[column] else _MISMATCH
            )
            gap_score = (
                max(scores.get((row - 1, column), 0), scores.get((row, column - 1), 0))
                + _GAP
            )
            if (score := max(diagonal_score, gap_score)) > 0:
                scores[row, column] = score

    row, column = max(scores, key=scores.get, default=(0, 0))
    best_score = scores.get((row, column), 0)
    matched = {}
    while score := scores.get((row, column)):
        is_match = template[row] == text[column]
        if score == scores.get((row - 1, column - 1), 0) + (
            _MATCH if is_match else _MISMATCH
        ):
            if is_match:
                matched[row] = column
            row, column = row - 1, column - 1
        elif score == scores.get((row - 1, column), 0) + _GAP:
            row -= 1
        else:
            column -= 1
    return best_score, matched


def _cluster_diagonals(diagonals: list[int], max_width: int) -> list[list[int]]:
    """Cluster diagonals close enough to belong to one occurrence and return each cluster's [min, max]."""
    clusters = []
    for diagonal in sorted(diagonals):
        if not clusters or diagonal - clusters[-1][0] > max_width:
            clusters.append([diagonal, diagonal])
        clusters[-1][1] = diagonal
    return clusters


def _alignment_sort_key(alignment: tuple) -> tuple:
    score, coverage, *tiebreakers = alignment
    return -score, -coverage, tiebreakers
