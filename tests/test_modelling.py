"""Tests for the model jobs. Holdout evaluation uses full training runs; all other tests use short runs."""

import logging
import math

import numpy as np
import pytest

from panelmend.functions.classes import label_index
from panelmend.plans import inputs
from panelmend.plans.model_audits import feature_importance
from panelmend.plans.model_input import (
    build_cleaned_feed_features,
    prepare_model_input,
    train_test_split,
)
from panelmend.sources.store import Store
from tests import made_up
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    count_shuffle_bytes,
    settings,
    started_jobs,
)


def test_model_input_matches_encoded_records_and_train_test_split(
    spark, hostile_tables, tmp_path
):
    model_input_df = prepare_model_input(spark, hostile_tables, tmp_path)
    assert_matches_sql(
        model_input_df.drop("split"), "encoded_labelled_records", hostile_tables
    )
    split_df = train_test_split(spark, hostile_tables)
    assert_same_rows(
        model_input_df.select("row_no", "split"), split_df.select("row_no", "split")
    )
    snapshot = Store(spark, tmp_path).snapshot()
    assert_matches_sql(
        snapshot.read("vocabulary"), "category_vocabulary", hostile_tables
    )
    assert (
        snapshot.notes["n_test"]
        == snapshot.read("test_set").count()
        == math.ceil(model_input_df.count() / 5)
    )


def test_messages_are_deduplicated_without_shuffling_unused_columns(spark, tmp_path):
    # The names are synthetic: random hex strings.
    names = [np.random.default_rng(seed).bytes(2_000).hex() for seed in range(100)]
    feed = [
        {"feed_no": n // 2, "customer_id": "C", "full_name": name}
        for n, name in enumerate(names)
    ]
    data_dir = made_up.write_tables(tmp_path, credit_feed=feed + feed[:10])
    with started_jobs(spark) as jobs:
        assert (
            build_cleaned_feed_features(inputs.credit_feed(spark, data_dir)).count()
            == 100
        )
    assert count_shuffle_bytes(spark, jobs) < 50_000
