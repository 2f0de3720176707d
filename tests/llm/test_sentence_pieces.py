from collections import Counter, defaultdict
from itertools import permutations
from math import exp

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from panelmend.llm import queries
from panelmend.llm.lattice import Lattice, PieceTrie
from panelmend.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    sample_segmentations,
)
from panelmend.llm.texts import Texts
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import make_edge_case_documents, create_documents_df

PIECES = {
    b"a": 256,
    b"b": 257,
    b" ": 258,
    b"ab": 259,
    b"ba": 260,
    b" a": 261,
    b"aba": 262,
}
WEIGHTS = np.array([-9.0] * 256 + [-1.0, -1.2, -0.8, -1.5, -2.5, -1.1, -3.0])


@pytest.fixture(scope="module")
def model_file() -> str:
    return queries.resolve_tokenizer_file(queries.SENTENCE_PIECE_MODEL_FILE)


def enumerate_segmentations(text: bytes) -> list[tuple[int, ...]]:
    prefix_matches = (
        (piece_id, text[len(piece) :])
        for piece, piece_id in PIECES.items()
        if text.startswith(piece)
    )
    return (
        [
            (piece_id, *tail)
            for piece_id, rest in prefix_matches
            for tail in enumerate_segmentations(rest)
        ]
        if text
        else [()]
    )


def segmentation_probabilities(text: bytes) -> dict[tuple[int, ...], float]:
    weights = {
        ids: exp(WEIGHTS[list(ids)].sum()) for ids in enumerate_segmentations(text)
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draws(text: bytes, n_seeds: int, n_samples: int) -> list:
    lattice = Lattice(
        PieceTrie(PIECES, WEIGHTS, np.arange(256)), Texts.of(pa.array([text] * n_seeds))
    )
    return lattice.sample(np.arange(n_seeds), n_samples)


def test_requesting_more_samples_than_exist_returns_each_segmentation_once():
    expected = segmentation_probabilities(b"abab aba ab")
    for samples in draws(b"abab aba ab", 5, len(expected) + 3):
        assert len(samples) == len(expected) and {
            sample.inclusion_score for sample in samples
        } == {0}
        assert {
            tuple(sample.ids): exp(sample.log_probability) for sample in samples
        } == pytest.approx(expected)


def test_samples_without_replacement_and_inclusion_scores_give_unbiased_estimates():
    expected = segmentation_probabilities(b"aba a")
    n_seeds = 20_000
    order_frequencies = Counter()
    estimates = defaultdict(float)
    for samples in draws(b"aba a", n_seeds, 3):
        order_frequencies[tuple(tuple(sample.ids) for sample in samples)] += 1 / n_seeds
        for sample in samples:
            estimates[tuple(sample.ids)] += (
                exp(sample.log_probability - sample.inclusion_score) / n_seeds
            )
    for order in permutations(expected, 3):
        first, second, third = (expected[ids] for ids in order)
        probability = first * second / (1 - first) * third / (1 - first - second)
        assert order_frequencies[order] == pytest.approx(
            probability, abs=5 * (probability / n_seeds) ** 0.5
        )
    assert estimates == pytest.approx(expected, rel=0.08)


def test_long_word_samples_match_between_per_word_and_batched_paths(monkeypatch):
    results = []
    for word_threshold in (0, 6, 1_000):
        monkeypatch.setattr("panelmend.llm.lattice._FEW_WORDS", word_threshold)
        samples_per_text = draws(b"a ba " + b"ab" * 200 + b" aba", 4, 3)
        results.append(
            [
                (ids.tolist(), *scores)
                for samples in samples_per_text
                for ids, *scores in samples
            ]
        )
    assert results[0] == results[1] == results[2]


def test_edge_case_documents_round_trip_through_decode_pieces_and_sentencepiece(
    spark, model_file
):
    documents = [
        *make_edge_case_documents(),
        (40, "  two  blanks \U00020000 ﬁ <s>"),
        (41, "a" * 3_000),
    ]
    sampled_df = sample_segmentations(
        create_documents_df(spark, documents, ids=1, seed=2), model_file, n_samples=2
    )
    rows = decode_pieces(sampled_df, model_file).collect()
    expected = [
        (doc_id, sample, text or "")
        for doc_id, text in documents
        for sample in range(2 if text else 1)
    ]
    assert_same_rows([(row.doc_id, row.sample, row.text) for row in rows], expected)
    assert SentencePieceProcessor(model_file=model_file).decode(
        [row.ids for row in rows]
    ) == [row.text for row in rows]
    assert all(
        row.is_lossless and row.log_probability <= 0 and row.inclusion_score <= 0
        for row in rows
    )
    assert len({tuple(row.ids) for row in rows if row.doc_id == 20}) == 2
    assert len({tuple(row.ids) for row in rows if row.doc_id in (6, 7)}) == 4
    assert (
        sample_segmentations(create_documents_df(spark, []), model_file, 2).collect()
        == []
    )


def test_samples_depend_only_on_row_and_seed(spark, small_tables, model_file):
    docs_df = queries.documents(spark, small_tables)
    samples = queries.sampled_segmentations(spark, small_tables).collect()
    assert (
        len({(row.doc_id, *row.ids) for row in samples})
        == len(samples)
        > 2.9 * docs_df.count()
    )
    assert_same_rows(
        sample_segmentations(docs_df.repartition(7), model_file, 3), samples
    )
    reseeded = sample_segmentations(docs_df, model_file, 3, seed=1).collect()
    assert (
        len({tuple(row.ids) for row in samples} & {tuple(row.ids) for row in reseeded})
        < len(samples) / 20
    )


def test_text_changed_by_normalization_is_flagged_as_lossy(spark, model_file):
    assert (
        not sample_segmentations(
            create_documents_df(spark, [(1, "a▁b")]), model_file, 1
        )
        .first()
        .is_lossless
    )


def test_encoding_matches_sentencepiece_and_invalid_ids_decode_to_null(
    spark, model_file
):
    processor = SentencePieceProcessor(model_file=model_file)
    texts = [" Grüße, 世界!\n", "", None]
    encoded = (
        encode_pieces(create_documents_df(spark, enumerate(texts)), model_file)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in encoded] == [
        processor.encode(text or "") for text in texts
    ]
    ids_df = create_df(
        spark,
        zip([encoded[0].ids, None, [5, None], [-1], [32_000], [258]]),
        "ids array<int>",
    )
    assert [row.text for row in decode_pieces(ids_df, model_file).collect()] == [
        texts[0],
        *[None] * 4,
        "�",
    ]
