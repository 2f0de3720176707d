"""Streaming inference on feed messages with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, struct
from pyspark.sql.streaming import DataStreamWriter

from panelmend.ml.classifier import Classifier
from panelmend.ml.training import TrainingOptions
from panelmend.operators.digests import Digest
from panelmend.operators.encoding import ACTIVE_FEATURES
from panelmend.operators.versions import newest_per_key
from panelmend.plans import inputs
from panelmend.plans.model_input import build_cleaned_features
from panelmend.plans.modelling import DEFAULT_OPTIONS, prediction_columns, train
from panelmend.plans.parsing import parsed_columns
from panelmend.plans.schema import (
    CATEGORICAL_FEATURES,
    CUSTOMER,
    LABEL,
    MONTHS_PER_CUSTOMER,
    RAW_FEATURES,
)
from panelmend.sources.storage import PathLike
from panelmend.sources.store import Store, Transaction
from panelmend.streaming.batches import (
    commit_each_batch,
    run_available_now,
    deduplicate_messages,
    join_stored_table,
)
from panelmend.streaming.replay import replay_as_stream

LATEST_FEATURES = "latest_features"
FEED_SCORES = "feed_scores"

_SCORING_JOB = "scoring of the feed"


def prepare_feed_scoring(
    history_df: DataFrame, store: Store, options: TrainingOptions = DEFAULT_OPTIONS
) -> None:
    """Save a model trained on the raw history and each customer's latest cleaned features, unless already saved."""

    def save_model_and_features(txn: Transaction, digest: Digest) -> None:
        cleaned_df = build_cleaned_features(history_df, [CUSTOMER])
        train(cleaned_df, ["row_no"], txn, options)
        features_df = cleaned_df.select(
            CUSTOMER, "row_no", struct(*CATEGORICAL_FEATURES).alias("latest")
        )
        latest_df = newest_per_key(
            features_df.filter(col(CUSTOMER).isNotNull()), [CUSTOMER], ["row_no"]
        )
        txn.replace_keyed(
            LATEST_FEATURES,
            latest_df.drop("row_no"),
            [CUSTOMER],
            digest.n_rows // MONTHS_PER_CUSTOMER,
        )

    store.owned_by(_SCORING_JOB).start_from(
        history_df.select("row_no", CUSTOMER, *RAW_FEATURES, LABEL),
        save_model_and_features,
    )


def score_feed(feed_df: DataFrame, store: Store) -> DataStreamWriter:
    """Append one prediction per message to the `feed_scores` table, using the stored model and latest features.

    A score depends only on the message, the model and those features, so batching and restarts cannot change it.
    `n_unseen` counts the features whose category was not seen during training.
    """
    if LATEST_FEATURES not in store.snapshot():
        raise RuntimeError(
            f"{store.root} has no model for the feed; call prepare_feed_scoring first"
        )
    model = Classifier.load(store.snapshot())
    imputed_cols = {
        feature: coalesce(feature, f"latest.{feature}")
        for feature in CATEGORICAL_FEATURES
    }
    n_unseen = (len(CATEGORICAL_FEATURES) - array_size(ACTIVE_FEATURES)).alias(
        "n_unseen"
    )

    def append_scores(batch_df: DataFrame, txn: Transaction) -> None:
        new_df = deduplicate_messages(batch_df, "feed_no", txn, FEED_SCORES)
        features_df = join_stored_table(
            new_df, batch_df, txn, LATEST_FEATURES, CUSTOMER, "left"
        ).withColumns(imputed_cols)
        scored_df = model.transform(features_df, ["feed_no"])
        txn.append(
            FEED_SCORES,
            scored_df.select("feed_no", "id", n_unseen, *prediction_columns()),
        )

    parsed_df = feed_df.select(
        "feed_no", "id", CUSTOMER, *parsed_columns(CATEGORICAL_FEATURES)
    )
    return commit_each_batch(parsed_df, store.owned_by(_SCORING_JOB), append_scores)


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: PathLike | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Train on the stored records if needed, replay the feed through `score_feed`, and return the scores."""
    store = Store(spark, output_dir).owned_by(_SCORING_JOB)
    prepare_feed_scoring(inputs.credit_records(spark, data_dir), store, options)
    feed_df = inputs.credit_feed(spark, data_dir).select(
        "feed_no", "id", CUSTOMER, *RAW_FEATURES
    )
    run_available_now(score_feed(replay_as_stream(feed_df, "feed_no", store), store))
    return store.read(FEED_SCORES)
