"""Language identification with span-level labels for mixed-language texts.

A word's candidate languages are those that use its script. Candidates are scored by naive Bayes over character n-grams,
and Viterbi decoding then labels all words of a text jointly, with a penalty for each language switch.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, get, lit, pmod, xxhash64

from panelmend.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    segment_ids,
    ranges,
    segment_reduce,
    run_offsets,
    segment_sum,
)
from panelmend.llm.characters import LETTER, N_SCRIPTS, CharacterTable, character_tables
from panelmend.llm.tasks import (
    Columns,
    map_batches,
    broadcast_model,
    text_of,
    column_to_numpy,
    with_text_results,
)
from panelmend.llm.texts import (
    BLOCK_BYTES,
    Spans,
    Texts,
    iter_block_slices,
    byte_lengths,
    build_struct_lists,
)
from panelmend.llm.viterbi import viterbi_decode

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 4)
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.02
# Log-likelihoods are quantized to integer multiples of this unit so that tied paths compare exactly equal.
_SCORE_UNIT = 1 / 1024
_RESULT_SCHEMA = "lang_pred string, lang_score double, lang_spans array<struct<lang: string, start: long, end: long>>"


class LanguageModel(NamedTuple):
    """Per-language priors, n-gram bucket weights and script masks, ordered by descending training frequency."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray
    scripts: np.ndarray


def train_language_model(
    examples: DataFrame,
    max_examples: int = 20_000,
    max_languages: int = 500,
    bucket_bits: int = 17,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on the full text of up to about `max_examples` rows per language, sampled by text hash.

    N-grams are hashed into `2 ** bucket_bits` buckets per language, so model size is independent of corpus size.
    Rows with no label or no letters contribute no n-grams. Raises ValueError for more than `max_languages` labels.
    """
    labelled = examples.select(
        col(label_column).cast("string").alias("label"),
        text_of(text_column).alias("text"),
    )
    label_counts = (
        labelled.groupBy("label")
        .count()
        .dropna()
        .orderBy(desc("count"), "label")
        .take(max_languages + 1)
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"{label_column} has more than {max_languages} different values"
        )
    languages = [label for label, _ in label_counts]
    n_examples = np.array([count for _, count in label_counts])
    language_id = array_position(lit(languages).cast("array<string>"), col("label")) - 1
    sample_key = pmod(
        xxhash64("text"),
        get(lit(n_examples.tolist()).cast("array<long>"), language_id.cast("int")),
    )
    sample = labelled.filter(sample_key < max_examples).select(
        language_id.alias("language"), "text"
    )
    characters = broadcast_model(examples.sparkSession, character_tables())
    shape = (len(languages), N_SCRIPTS + 2**bucket_bits)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(shape, np.int64).ravel()
        for block in (
            batch[rows]
            for batch in batches
            for rows in iter_block_slices(byte_lengths(batch["text"]))
        ):
            texts = Texts.of(block["text"]).code_points()
            words, scripts = _words(texts, characters.value)
            language_offsets = (
                column_to_numpy(block["language"])[segment_ids(words.offsets)]
                * shape[1]
            )
            np.add.at(counts, language_offsets + scripts, words.lengths)
            bucket_offsets = np.repeat(language_offsets + N_SCRIPTS, words.lengths + 1)
            for buckets in _ngram_buckets(
                texts, words.starts, words.lengths, characters.value, bucket_bits
            ):
                np.add.at(counts, bucket_offsets + buckets, 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_batches(sample, count_features, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(shape, np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    trained_ids = np.flatnonzero(counts.any(axis=1))
    script_counts = counts[trained_ids, :N_SCRIPTS]
    ngram_counts = counts[trained_ids, N_SCRIPTS:]
    probs = (1 - _SMOOTHING) * ngram_counts / ngram_counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / ngram_counts.shape[1]
    return LanguageModel(
        [languages[index] for index in trained_ids],
        priors=np.rint(np.log(n_examples[trained_ids]) / _SCORE_UNIT).astype(np.int64),
        weights=np.ascontiguousarray(
            np.rint(np.log(probs.T) / len(_NGRAM_SIZES) / _SCORE_UNIT), np.int16
        ),
        scripts=(
            script_counts
            >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True)
        ).T,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    text_column: str = "text",
) -> DataFrame:
    """Add language predictions for each document's full text. Reads only the text column and requires no shuffle.

    `lang_spans` lists the spans of each language as zero-based character offsets; each language switch costs
    `switch_penalty` in natural log-likelihood. `lang_pred` is the language with the most letters, with ties broken by
    training frequency. `lang_score`, from 0 to 1, is that language's fraction of the letters multiplied by its
    probability on its spans. Letters in a script that a language does not use never count towards that language.

    Null texts and texts without letters are labelled `und` with a score of 0, as are all texts if the model has no
    languages. Rows are processed independently, and empty input gives empty output. Existing columns are preserved
    unless they have the same name as an output column.
    """
    model_broadcast = broadcast_model(docs.sparkSession, (model, character_tables()))

    def predict_block(texts: Texts) -> Columns:
        return _predict_languages(
            texts.code_points(),
            *model_broadcast.value,
            round(switch_penalty / _SCORE_UNIT),
        )

    return with_text_results(
        docs,
        [text_column],
        predict_block,
        _RESULT_SCHEMA,
        BLOCK_BYTES // (1 + len(model.languages) // 16),
    )


def _predict_languages(
    texts: Texts, model: LanguageModel, characters: CharacterTable, penalty: int
) -> Columns:
    if not model.languages:
        return (
            [UNDETERMINED] * texts.n_texts,
            np.zeros(texts.n_texts),
            [[]] * texts.n_texts,
        )
    words, scripts = _words(texts, characters)
    scores = np.zeros((len(scripts), len(model.languages)), np.int64)
    for script in np.flatnonzero(
        np.bincount(scripts, minlength=N_SCRIPTS) * model.scripts.any(axis=1)
    ):
        word_ids = np.flatnonzero(scripts == script)
        scores[word_ids] = _score_words(
            texts,
            words.starts[word_ids],
            words.lengths[word_ids],
            script,
            model,
            characters,
            penalty,
        )
    has_words = np.diff(words.offsets) > 0
    scores[words.offsets[:-1][has_words]] += model.priors
    labels = viterbi_decode(scores, words.offsets, penalty)
    text_ids = segment_ids(words.offsets)

    span_offsets = run_offsets(text_ids, labels)
    first_words = span_offsets[:-1]
    last_words = span_offsets[1:] - 1
    letter_counts = np.zeros((texts.n_texts, len(model.languages)), np.int64)
    np.add.at(
        letter_counts,
        (text_ids[first_words], labels[first_words]),
        segment_sum(words.lengths * model.scripts[scripts, labels], span_offsets),
    )
    dominant = letter_counts.argmax(axis=1)
    logits = np.zeros(letter_counts.shape)
    is_dominant = labels[first_words] == dominant[text_ids[first_words]]
    np.add.at(
        logits,
        text_ids[first_words][is_dominant],
        segment_sum(scores, span_offsets)[is_dominant] * _SCORE_UNIT,
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    letter_fraction = letter_counts.max(axis=1) / np.maximum(
        segment_sum(words.lengths, words.offsets), 1
    )

    language_names = pa.array([*model.languages, UNDETERMINED])
    text_starts = texts.offsets[text_ids[first_words]]
    lang_spans = build_struct_lists(
        np.searchsorted(first_words, words.offsets),
        lang=language_names.take(labels[first_words]),
        start=words.starts[first_words] - text_starts,
        end=words.starts[last_words] + words.lengths[last_words] - text_starts,
    )
    lang_score = (
        letter_fraction
        * exp_logits[np.arange(texts.n_texts), dominant]
        / exp_logits.sum(axis=1)
    )
    return (
        language_names.take(np.where(has_words, dominant, len(model.languages))),
        lang_score,
        lang_spans,
    )


def _words(texts: Texts, characters: CharacterTable) -> tuple[Spans, np.ndarray]:
    """Return word spans and their scripts. A word is a same-script run of letters and vowel signs, not signs alone."""
    scripts = characters.script.take(texts.data)
    starts, lengths, offsets = texts.runs(scripts)
    is_word = characters.kind.take(texts.data.take(starts)) >= LETTER
    kinds = characters.kind.take(
        texts.data.take(ranges(starts[~is_word], lengths[~is_word]))
    )
    is_word[~is_word] = (
        segment_sum(kinds >= LETTER, lengths_to_offsets(lengths[~is_word])) > 0
    )
    return Spans(
        starts[is_word], lengths[is_word], lengths_to_offsets(is_word)[offsets]
    ), scripts.take(starts[is_word])


def _score_words(
    texts: Texts,
    starts: np.ndarray,
    lengths: np.ndarray,
    script: int,
    model: LanguageModel,
    characters: CharacterTable,
    penalty: int,
) -> np.ndarray:
    """Score words of one script. Languages that do not use it are penalized by more than the cost of two switches."""
    candidates = np.flatnonzero(model.scripts[script])
    log_likelihoods = np.zeros((len(starts), 1), np.int64)
    if len(candidates) > 1:
        buckets_by_size = _ngram_buckets(
            texts, starts, lengths, characters, len(model.weights).bit_length() - 1
        )
        letter_scores = sum(
            model.weights.take(buckets, axis=0) for buckets in buckets_by_size
        )
        log_likelihoods = segment_reduce(
            np.add, letter_scores, lengths_to_offsets(lengths + 1), np.int64
        )[:, candidates]
    scores = np.repeat(
        log_likelihoods[:, :1] - 2 * penalty - 1, len(model.languages), axis=1
    )
    scores[:, candidates] = log_likelihoods
    return scores


def _ngram_buckets(
    texts: Texts,
    starts: np.ndarray,
    lengths: np.ndarray,
    characters: CharacterTable,
    bucket_bits: int,
) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the hash buckets of the n-grams ending at each letter and at each word's end."""
    letters = characters.lower.take(
        texts.data.take(ranges(starts, lengths + 1), mode="clip")
    ).astype(np.uint64)
    letters[lengths_to_offsets(lengths + 1)[1:] - 1] = ord(" ")
    # N-grams stop at the preceding word boundary and never extend into the previous word.
    follows_letter = np.roll(letters, 1) != ord(" ")
    ngram_hashes = np.zeros(len(letters), np.uint64)
    for size in range(1, max(_NGRAM_SIZES) + 1):
        ngram_hashes = (
            np.roll(ngram_hashes, 1) * follows_letter + letters + (size << 32)
        ) * GOLDEN_RATIO_64
        if size in _NGRAM_SIZES:
            yield (ngram_hashes >> 64 - bucket_bits).view(np.int64)
