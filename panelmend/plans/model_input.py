"""Prepare model input from cleaned records: shuffling, splitting, scaling and encoding."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from panelmend.functions.classes import label_index, one_hot_label, most_likely_class
from panelmend.ml.classifier import SCALED_FEATURES, FeatureEncoder
from panelmend.operators.digests import row_hash
from panelmend.operators.encoding import (
    ACTIVE_FEATURES,
    Vocabulary,
    unpivot_categories,
    fit_ranges,
    min_max_scale,
)
from panelmend.operators.sampling import TEST, TRAIN, holdout_split, shuffled
from panelmend.plans import inputs
from panelmend.plans.cleaning import clean, mask_unused_fields
from panelmend.plans.schema import (
    CATEGORICAL_FEATURES,
    CLASSES,
    CONTINUOUS_FEATURES,
    CUSTOMER,
    LABEL,
)
from panelmend.sources.scratch import stage
from panelmend.sources.storage import PathLike
from panelmend.sources.store import Store, Transaction

log = logging.getLogger(__name__)

SEED = 42
TEST_FRACTION = 0.2
UNLABELLED = "unlabelled"

TRAIN_SET = "train_set"
TEST_SET = "test_set"
TEST_PREDICTIONS = "test_predictions"
PREDICTIONS_CSV = "predictions_csv"
SCORES = "scores"
IMPORTANCE = "feature_importance"
TRAINED_ON = "trained_on"

# Output tables and metadata that are only valid for one fitted encoder and the model trained with it.
_MODEL_TABLES = (
    TRAIN_SET,
    TEST_SET,
    TEST_PREDICTIONS,
    PREDICTIONS_CSV,
    SCORES,
    IMPORTANCE,
)
_MODEL_METADATA_KEYS = (
    "n_features",
    "n_train",
    "n_test",
    "history",
    "metrics",
    "confusion",
    TRAINED_ON,
)


def is_labelled() -> Column:
    return col(LABEL).isin(*CLASSES)


def with_split(records: DataFrame, key: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add a `split` column: 'test' for a random 20% of labelled rows, 'train' for the other 80%, else 'unlabelled'.

    Sampling is per row, so a customer can appear in both sets. Hold-out metrics therefore reflect performance on
    additional months of known customers, and overestimate performance on new customers.
    """
    split = holdout_split(records.filter(is_labelled()), key, TEST_FRACTION, seed)
    return records.withColumn("split", when(is_labelled(), split).otherwise(UNLABELLED))


def with_customer_split(records: DataFrame, seed: int = SEED) -> DataFrame:
    """Like `with_split`, but hold out a random 20% of customers. Labelled rows with a null customer go to 'train'."""
    has_customer = col(CUSTOMER).isNotNull()
    customers = records.filter(is_labelled() & has_customer).select(CUSTOMER).distinct()
    split = when(
        has_customer, holdout_split(customers, [CUSTOMER], TEST_FRACTION, seed)
    ).otherwise(TRAIN)
    return records.withColumn("split", when(is_labelled(), split).otherwise(UNLABELLED))


def build_cleaned_features(
    raw_df: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Clean the id, label, categorical features and `extra_fields`, stage them for reuse and add the split."""
    return with_split(
        stage(
            clean(raw_df, ["id", *CATEGORICAL_FEATURES, *extra_fields, LABEL]),
            "features",
        ),
        ["row_no"],
    )


def build_cleaned_feed_features(feed: DataFrame) -> DataFrame:
    """Deduplicate feed messages and clean their id and categorical features independently of the stored records."""
    fields = ["id", *CATEGORICAL_FEATURES]
    # Hash the full row first, so messages that differ only in masked fields are not treated as duplicates.
    messages = (
        mask_unused_fields(feed.withColumn("_content", row_hash(feed)), fields)
        .distinct()
        .drop("_content")
    )
    return clean(
        stage(messages, "messages"), fields, order=["feed_no"], keep=["feed_no"]
    )


def get_id_columns(key: Sequence[str]) -> list[str]:
    """Return the key columns and the record id column, without duplicates."""
    return list(dict.fromkeys([*key, "id"]))


def refit_encoder(
    records: DataFrame, output: Transaction, continuous: Sequence[str] = ()
) -> FeatureEncoder:
    """Fit the encoder on all cleaned records and save it, dropping any previous model and its results."""
    output.forget(*_MODEL_TABLES, *_MODEL_METADATA_KEYS)
    FeatureEncoder.fit(records, CATEGORICAL_FEATURES, continuous).save(output)
    return FeatureEncoder.load(output)


def store_model_input(
    records: DataFrame, key: Sequence[str], encoder: FeatureEncoder, output: Transaction
) -> None:
    """Encode cleaned, split records and write them to the `train_set` and `test_set` tables."""
    encoded = encoder.transform(records, key).select(
        *get_id_columns(key),
        "split",
        lit(encoder.n_features).alias("n_features"),
        ACTIVE_FEATURES,
        *([SCALED_FEATURES] if encoder.ranges else []),
        label_index(col(LABEL), CLASSES).alias("label_index"),
        one_hot_label(col(LABEL), CLASSES).alias("target"),
    )
    output.notes["n_features"] = encoder.n_features
    output.notes["n_train"] = output.replace(
        TRAIN_SET, encoded.filter(col("split") == TRAIN)
    ).count()
    output.notes["n_test"] = output.replace(
        TEST_SET, encoded.filter(col("split") == TEST)
    ).count()
    log.info("%(n_train)d training rows and %(n_test)d test rows", output.notes)


def prepare_model_input(
    spark: SparkSession, data_dir: str, output_dir: PathLike | None = None
) -> DataFrame:
    """Clean, one-hot encode and split the records, and store the vocabulary, the training set and the test set."""
    with Store(spark, output_dir).transaction() as output:
        records = build_cleaned_features(inputs.credit_records(spark, data_dir))
        store_model_input(records, ["row_no"], refit_encoder(records, output), output)
    return output.read(TRAIN_SET).unionByName(output.read(TEST_SET))


def shuffle_records(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return each record's position in a reproducible random order."""
    return shuffled(
        inputs.credit_records(spark, data_dir).select("row_no", "id"), ["row_no"], seed
    )


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Hold out a reproducible random sample of exactly 20% of the labelled records."""
    labelled = inputs.credit_records(spark, data_dir).filter(is_labelled())
    return with_split(labelled.select("row_no", "id", LABEL), ["row_no"], seed)


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the continuous features of the cleaned records to [0, 1]."""
    features = stage(
        clean(inputs.credit_records(spark, data_dir), CONTINUOUS_FEATURES), "features"
    )
    return features.withColumns(
        min_max_scale(fit_ranges(features, CONTINUOUS_FEATURES))
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every category of the categorical features, with its one-hot indicator name, index and row count."""
    cleaned = clean(inputs.credit_records(spark, data_dir), CATEGORICAL_FEATURES)
    return Vocabulary.fit(cleaned, CATEGORICAL_FEATURES).entries


def encode_new_records(
    spark: SparkSession, data_dir: str, output_dir: PathLike | None = None
) -> DataFrame:
    """Save the vocabulary of the stored records and encode the feed with it. Unseen categories get a null index."""
    with Store(spark, output_dir).transaction() as output:
        cleaned = clean(inputs.credit_records(spark, data_dir), CATEGORICAL_FEATURES)
        vocabulary = refit_encoder(cleaned, output).vocabulary
    unpivoted = unpivot_categories(
        build_cleaned_feed_features(inputs.credit_feed(spark, data_dir)),
        vocabulary.features,
        ["feed_no"],
    )
    n_features = lit(vocabulary.size).alias("n_features")
    return vocabulary.index_cells(unpivoted).select(
        "feed_no", "feature", "category", "feature_index", n_features
    )


def label_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution for each feature category, to show which categories are predictive."""
    cleaned = clean(
        inputs.credit_records(spark, data_dir), [*CATEGORICAL_FEATURES, LABEL]
    )
    count_columns = {name: f"n_{name.lower()}" for name in CLASSES}
    distribution = (
        unpivot_categories(cleaned, CATEGORICAL_FEATURES, [LABEL])
        .groupBy("feature", "category")
        .agg(
            *(
                count_if(col(LABEL) == name).alias(alias)
                for name, alias in count_columns.items()
            ),
            count_if(is_labelled()).alias("n_labelled"),
            count("*").alias("n"),
        )
    )
    counts = array(*count_columns.values())
    n_labelled = col("n_labelled")
    return distribution.select(
        "feature",
        "category",
        *count_columns.values(),
        (col("n") - n_labelled).alias("n_unlabelled"),
        when(n_labelled > 0, most_likely_class(counts, CLASSES)).alias("top_label"),
        try_divide(array_max(counts), n_labelled).alias("top_share"),
    )
