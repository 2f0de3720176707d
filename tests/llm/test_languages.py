from random import Random

import numpy as np
import pytest

from panelmend.llm import queries
from panelmend.llm.arrays import lengths_to_offsets
from panelmend.llm.languages import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from panelmend.llm.viterbi import viterbi_decode
from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_documents,
    generate_text,
    create_documents_df,
)

# Three synthetic languages, each defined by its syllables.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": ("sch", "ung", "ä", "ich", "zw", "eit", "ge", "pf", "au"),
    "cc": ("при", "вет", "да", "ко", "ст", "ов", "ни"),
}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = Random(1)
    examples = [
        (lang, generate_text(rng, 80, LANGUAGES[lang]))
        for lang in ["aa", "aa", "bb", "cc"] * 20
    ]
    examples += [(None, "no label"), ("dd", "12345"), ("aa", None)]
    docs_df = create_documents_df(
        spark,
        enumerate(text for _, text in examples),
        lang=[lang for lang, _ in examples],
        label=0,
    )
    return train_language_model(docs_df, max_examples=15)


def predict_languages(spark, model: LanguageModel, texts: list) -> list:
    return (
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("penalty", [0, 3, 20, 10_000])
def test_viterbi_score_matches_sequential_reference(penalty):
    rng = np.random.default_rng(penalty)
    offsets = lengths_to_offsets(np.array([0, 1, 31, 32, 33, 0, 700, 64, 2]))
    scores = rng.integers(-9, 1, (offsets[-1], 3))
    labels = viterbi_decode(scores, offsets, penalty)
    for doc_scores, doc_labels in zip(
        np.split(scores, offsets[1:-1]), np.split(labels, offsets[1:-1])
    ):
        totals = np.zeros(3, int)
        for word_scores in doc_scores:
            totals = np.maximum(totals, totals.max() - penalty) + word_scores
        assert (
            doc_scores[np.arange(len(doc_labels)), doc_labels].sum()
            - penalty * np.count_nonzero(np.diff(doc_labels))
            == totals.max()
        )


def test_viterbi_preserves_small_margin_across_long_run_of_ties():
    scores = np.zeros((1_000_100, 3), np.int64)
    scores[0], scores[500_000], scores[999_999] = [-9, 0, -2], [0, -1, 0], [0, -50, -50]
    labels = viterbi_decode(scores, np.array([0, 1_000_000, 1_000_100]), penalty=20)
    assert not labels.any()
    scores[999_999] = 0
    labels = viterbi_decode(scores, np.array([0, 1_000_000, 1_000_100]), penalty=20)
    assert np.array_equal(labels, np.repeat([1, 0], [1_000_000, 100]))


def test_viterbi_can_switch_label_at_every_word():
    scores = np.tile([[0, -25], [-25, 0]], (50_000, 1))
    assert (
        viterbi_decode(scores, np.array([0, len(scores)]), penalty=12).tolist()
        == [0, 1] * 50_000
    )


def test_splits_mixed_language_text_into_spans(spark, model):
    rng = Random(2)
    parts = [
        generate_text(rng, n_words, LANGUAGES[lang])
        for lang, n_words in [("aa", 20), ("bb", 60), ("cc", 1), ("aa", 9)]
    ]
    (row,) = predict_languages(spark, model, [". ".join(parts)])
    assert [span.lang for span in row.lang_spans] == ["aa", "bb", "cc", "aa"]
    assert [row.text[span.start : span.end] for span in row.lang_spans] == parts
    assert row.lang_pred == "bb"
    assert row.lang_score == pytest.approx(
        sum(map(str.isalpha, parts[1])) / sum(map(str.isalpha, row.text))
    )


@pytest.mark.parametrize(
    ("penalty", "expected"), [(5, ["aa", "bb", "aa"]), (50, ["aa"])]
)
def test_switch_penalty_controls_single_word_spans(spark, model, penalty, expected):
    docs_df = create_documents_df(
        spark,
        [
            (
                1,
                f"{generate_text(Random(3), 20)} zwau {generate_text(Random(4), 20)}".upper(),
            )
        ],
    )
    assert [
        span.lang
        for span in identify_languages(docs_df, model, penalty).first().lang_spans
    ] == expected


def test_unicode_script_restricts_candidate_languages(spark, model):
    unseen_cyrillic, unknown_script = predict_languages(
        spark, model, ["жёлтый щука", "世界"]
    )
    assert (unseen_cyrillic.lang_pred, unseen_cyrillic.lang_score) == (
        "cc",
        pytest.approx(1),
    )
    assert (unknown_script.lang_pred, unknown_script.lang_score) == ("aa", 0)


def test_combining_marks_extend_words_but_do_not_count_as_letters(spark, model):
    word, mark_only = predict_languages(spark, model, ["हिन्दी", "\u093f"])
    assert (word.lang_spans[0].end, mark_only.lang_pred) == (6, "und")


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    rows = identify_languages(
        create_documents_df(
            spark, [*make_edge_case_documents(), (9, "12 + 3")], lang_pred=1, lang=2
        ),
        model,
    ).collect()
    assert len(rows) == len(make_edge_case_documents()) + 1
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.lang_pred in model.languages
                and 0 <= row.lang_score <= 1
                and row.lang == 2
            )
        else:
            assert (row.lang_pred, row.lang_score, row.lang_spans) == ("und", 0, [])
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = train_language_model(create_documents_df(spark, [], lang="aa"))
    assert [
        row.lang_pred
        for row in predict_languages(spark, empty_model, ["some words", None])
    ] == ["und", "und"]


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            create_documents_df(spark, enumerate("abc"), lang=list("xyz")),
            max_languages=2,
        )


def test_job_is_accurate_on_held_out_documents(spark, medium_tables):
    predictions_df = queries.document_languages(spark, medium_tables).join(
        queries.documents(spark, medium_tables), "doc_id"
    )
    is_correct = [
        row.lang_pred == row.lang
        for row in predictions_df.filter("held_out AND lang_pred != 'und'").collect()
    ]
    assert len(is_correct) > 300 and np.mean(is_correct) > 0.98
