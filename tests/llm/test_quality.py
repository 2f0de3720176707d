from random import Random

import numpy as np
import pyarrow as pa
import pytest

from panelmend.llm import queries
from panelmend.llm.boosting import BoostingOptions, fit_forest
from panelmend.llm.characters import character_tables
from panelmend.llm.quality import (
    document_statistics,
    score_quality,
    train_quality_model,
)
from panelmend.llm.texts import Texts
from tests.helpers import create_df
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    create_documents_df,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_document_statistics_match_hand_computed_values():
    texts = Texts.of(pa.array(["Go on go on.\nÄ 12 $\nÄ 12 $", "", "go go"]))
    statistics = document_statistics(texts, character_tables())
    expected = {
        "letters": 10 / 26,
        "capitals": 3 / 26,
        "digits": 4 / 26,
        "symbols": 2 / 26,
        "word_length": 1.7,
    }
    expected |= {
        "closed_lines": 1 / 3,
        "repeated_lines": 1 / 3,
        "repeated_words": 0.4,
        "repeated_phrases": 1 / 8,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in statistics.values())
    assert statistics["commonest_word"].tolist() == [0.1, 0, 0.5]


def test_forest_learns_feature_interaction_and_matches_manual_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.4)).astype(float)
    forest = fit_forest(
        rows[:2_000], labels[:2_000], BoostingOptions(n_trees=20, depth=3)
    )
    probabilities = forest.probabilities(rows[2_000:])
    assert np.mean((probabilities > 0.5) == labels[2_000:]) > 0.96

    for row, probability in zip(rows[2_000:2_020], probabilities):
        margin = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_training_and_scoring_handle_edge_case_documents_and_labels(spark):
    random = Random(1)
    # Corrupt every other text to create low-quality examples.
    examples = [
        (100 + n, generate_text(random, 40).replace(" ", " " if n % 2 else "$$$ "))
        for n in range(80)
    ]
    labels = [
        *((100 + n, n % 2) for n in range(80)),
        (None, 1),
        (3, None),
        (4, 7),
        (20, 1),
        (20, 1),
        (999, 0),
    ]
    docs_df = create_documents_df(
        spark,
        [*examples, *make_edge_case_documents()],
        quality_score="old",
        label=5,
        id=6,
    )
    model = train_quality_model(
        docs_df, create_df(spark, labels, LABELS_SCHEMA), max_examples=40
    )
    rows = score_quality(docs_df, model).collect()
    scores = {row.doc_id: row.quality_score for row in rows}
    assert len(rows) == len(examples) + len(make_edge_case_documents())
    assert all(
        0 <= row.quality_score <= 1 and (row.label, row.id) == (5, 6) for row in rows
    )
    assert [scores[100 + n] > 0.5 for n in range(80)] == [n % 2 == 1 for n in range(80)]
    assert scores[0] == scores[1] and scores[6] == scores[7]
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_empty_or_single_class_training_set_gives_constant_scores(spark):
    docs_df = create_documents_df(spark, [(1, "some text"), (2, None)])
    for labels, expected in [
        ([], pytest.approx(0.5)),
        ([(1, 1)], pytest.approx(0.9, abs=0.1)),
    ]:
        model = train_quality_model(docs_df, create_df(spark, labels, LABELS_SCHEMA))
        assert [
            row.quality_score for row in score_quality(docs_df, model).collect()
        ] == [expected] * 2


def test_document_quality_job_is_accurate_on_held_out_labels(spark, medium_tables):
    labeled_df = queries.document_quality(spark, medium_tables).join(
        queries.labels(spark, medium_tables), "doc_id"
    )
    held_out = labeled_df.filter("held_out").collect()
    assert all(row.predicted == (row.score >= 0.3) for row in held_out)
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            > 0.9
        )
