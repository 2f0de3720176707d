"""Document quality classification using gradient-boosted trees on language-independent text features."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from panelmend.llm.arrays import (
    ngram_hashes,
    hash_spans,
    lengths_to_offsets,
    segment_ids,
    ranges,
    segment_reduce,
    run_offsets,
    segment_sum,
)
from panelmend.llm.boosting import BoostingOptions, Forest, fit_forest
from panelmend.llm.characters import (
    CAPITAL,
    DIGIT,
    LETTER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    CharacterTable,
    character_tables,
)
from panelmend.llm.tasks import Columns, broadcast_model, with_text_results
from panelmend.llm.texts import Texts

_SENTENCE_TERMINATORS = [ord(char) for char in ".!?\"'”»。！？؟।"]
_SHORT_WORD, _SHORT_LINE, _PHRASE_WORDS = 3, 30, 3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    options: BoostingOptions = BoostingOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Forest:
    """Train a classifier on the full text of up to `max_examples` labelled documents, sampled by lowest id hash.

    The limit bounds both the broadcast labels and the features collected to the driver. Labels other than 0 or 1, and
    labels with no matching document, are ignored. With no training examples, the model scores every text 0.5.
    """
    labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    )
    sort_keys = xxhash64("id"), "label"
    sampled_labels = (
        labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    examples = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    char_table = broadcast_model(docs.sparkSession, character_tables())

    def extract_features(texts: Texts) -> Columns:
        return list(document_statistics(texts, char_table.value).values())

    feature_names = list(
        document_statistics(
            Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64)), character_tables()
        )
    )
    schema = ", ".join(f"{name} double" for name in feature_names)
    features_df = with_text_results(
        examples.join(broadcast(sampled_labels), "id"),
        ["text"],
        extract_features,
        schema,
    ).drop("text")
    sample = (
        features_df.orderBy(*sort_keys, *feature_names).limit(max_examples).toArrow()
    )
    return fit_forest(
        np.column_stack([sample[name] for name in feature_names]),
        sample["label"].to_numpy(),
        options,
    )


def score_quality(
    docs: DataFrame, model: Forest, text_column: str = "text"
) -> DataFrame:
    """Add `quality_score`, the predicted probability that each full text has label 1. Requires no shuffle.

    The score depends only on the text, so identical texts get the same score. Null is treated as empty, and empty text
    is scored on all-zero features. Empty input produces empty output. Other columns are preserved, except that an
    existing `quality_score` column is replaced.
    """
    model_broadcast = broadcast_model(docs.sparkSession, (model, character_tables()))

    def score(texts: Texts) -> Columns:
        forest, char_table = model_broadcast.value
        return [
            forest.probabilities(
                np.column_stack(list(document_statistics(texts, char_table).values()))
            )
        ]

    return with_text_results(docs, [text_column], score, "quality_score double")


def document_statistics(
    texts: Texts, char_table: CharacterTable
) -> dict[str, np.ndarray]:
    """Compute per-text features: length, character class ratios, word and line statistics, and repetition ratios."""
    texts = texts.code_points()
    char_classes = char_table.kind.take(texts.data)
    lowercased = char_table.lower.take(texts.data)
    words = texts.runs(char_classes != SPACE)
    lines = texts.runs((texts.data != ord("\n")) & (texts.data != ord("\r")))
    word_hashes = hash_spans(lowercased, words.starts, words.lengths)
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    n_phrases = np.maximum(n_words - _PHRASE_WORDS + 1, 0)
    phrase_hashes = ngram_hashes(word_hashes, _PHRASE_WORDS)[
        ranges(words.offsets[:-1], n_phrases)
    ]
    duplicate_word_ratio, top_word_ratio = _repetition_ratios(
        word_hashes, words.offsets
    )
    duplicate_phrase_ratio, top_phrase_ratio = _repetition_ratios(
        phrase_hashes, lengths_to_offsets(n_phrases)
    )
    duplicate_line_ratio, top_line_ratio = _repetition_ratios(
        hash_spans(lowercased, lines.starts, lines.lengths), lines.offsets
    )
    return {
        "log_characters": np.log1p(texts.lengths),
        "log_words": np.log1p(n_words),
        "log_lines": np.log1p(n_lines),
        "letters": _segment_mean(char_classes >= LETTER, texts.offsets),
        "capitals": _segment_mean(char_classes == CAPITAL, texts.offsets),
        "digits": _segment_mean(char_classes == DIGIT, texts.offsets),
        "punctuation": _segment_mean(char_classes == PUNCTUATION, texts.offsets),
        "symbols": _segment_mean(char_classes == SYMBOL, texts.offsets),
        "white_space": _segment_mean(char_classes == SPACE, texts.offsets),
        "word_length": _segment_mean(words.lengths, words.offsets),
        "log_longest_word": np.log1p(
            segment_reduce(np.maximum, words.lengths, words.offsets)
        ),
        "short_words": _segment_mean(words.lengths <= _SHORT_WORD, words.offsets),
        "words_from_letter": _segment_mean(
            char_classes[words.starts] >= LETTER, words.offsets
        ),
        "words_from_capital": _segment_mean(
            char_classes[words.starts] == CAPITAL, words.offsets
        ),
        "words_to_letter": _segment_mean(
            char_classes[words.starts + words.lengths - 1] >= LETTER, words.offsets
        ),
        "log_line_length": np.log1p(_segment_mean(lines.lengths, lines.offsets)),
        "short_lines": _segment_mean(lines.lengths <= _SHORT_LINE, lines.offsets),
        "closed_lines": _segment_mean(
            np.isin(
                texts.data[lines.starts + lines.lengths - 1], _SENTENCE_TERMINATORS
            ),
            lines.offsets,
        ),
        "repeated_words": duplicate_word_ratio,
        "commonest_word": top_word_ratio,
        "repeated_phrases": duplicate_phrase_ratio,
        "commonest_phrase": top_phrase_ratio,
        "repeated_lines": duplicate_line_ratio,
        "commonest_line": top_line_ratio,
    }


def _segment_mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sum(values, offsets) / np.maximum(np.diff(offsets), 1)


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of each text's items that duplicate any earlier item, and its most frequent item."""
    text_id_bits = len(offsets).bit_length()
    run_boundaries = run_offsets(
        np.sort(
            segment_ids(offsets).view(np.uint64) << 64 - text_id_bits
            | hashes >> text_id_bits
        )
    )
    duplicate_counts = np.diff(run_boundaries) - 1
    text_offsets = np.searchsorted(run_boundaries, offsets)
    n_items = np.maximum(np.diff(offsets), 1)
    return (
        segment_sum(duplicate_counts, text_offsets) / n_items,
        segment_reduce(np.maximum, duplicate_counts, text_offsets) / n_items,
    )
