"""Decode, export and evaluate class probabilities from external scorecards.

A score is valid if each of its probabilities is in [0, 1]. They need not sum to 1 and are not normalised.
"""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    greatest,
    isnull,
    lit,
    max_by,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from panelmend.functions.classes import (
    is_tied,
    label_index,
    most_likely_class,
    mean_squared_error,
)
from panelmend.operators.encoding import category_of
from panelmend.operators.metrics import class_metrics, confusion_counts, summary_metrics
from panelmend.operators.versions import newest_per_key
from panelmend.plans import inputs
from panelmend.plans.cleaning import clean
from panelmend.plans.schema import (
    CLASSES,
    LABEL,
    PREDICTION_HEADERS,
    PROBABILITY_COLUMNS,
)
from panelmend.sources.csv_export import export_csv, read_export
from panelmend.sources.storage import PathLike
from panelmend.sources.store import Store

log = logging.getLogger(__name__)

SCORER_PREDICTIONS_CSV = "scorer_predictions_csv"

_RECENCY_ORDER = ("scored_at", "score_no")
_ALIGNED_SCORERS = {"predicted_a": "scorecard_a", "predicted_b": "scorecard_b"}


def has_valid_probabilities() -> Column:
    return reduce(and_, (col(name).between(0, 1) for name in PROBABILITY_COLUMNS))


def aggregate_score_outcomes(
    scores: DataFrame, records: DataFrame, group_cols: Sequence[str] = ("scorer",)
) -> DataFrame:
    """Aggregate valid scores by record, `group_cols` and predicted class, and join them to the labelled records.

    Scores are pre-aggregated with their squared error for each possible label, so a record contributes only a few
    rows to the join no matter how often it was scored.
    """
    errors = (
        F.sum(mean_squared_error(_probability_array(), lit(name), CLASSES))
        for name in CLASSES
    )
    per_record = (
        scores.filter(has_valid_probabilities())
        .groupBy("row_no", *group_cols, _predicted_class().alias("predicted"))
        .agg(count("*").alias("n"), array(*errors).alias("errors"))
    )
    labelled = records.filter(col(LABEL).isin(*CLASSES)).withColumnRenamed(
        LABEL, "actual"
    )
    squared_error = get("errors", label_index(col("actual"), CLASSES))
    return (
        per_record.join(labelled, "row_no")
        .withColumn("squared_error", squared_error)
        .drop("errors")
    )


def decode_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score's predicted class, confidence and tie flag. All three are null for invalid scores."""
    decoded = {
        "predicted": _predicted_class(),
        "confidence": greatest(*PROBABILITY_COLUMNS),
        "is_tie": is_tied(_probability_array()),
    }
    masked_columns = (
        when(has_valid_probabilities(), value).alias(name)
        for name, value in decoded.items()
    )
    return inputs.outside_scores(spark, data_dir).select(
        "score_no", "row_no", "scorer", *masked_columns
    )


def align_scores_with_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the records with the latest valid predictions from the two main scorecards."""

    def latest_prediction(scorer: str) -> Column:
        return max_by(
            _predicted_class(),
            when(
                has_valid_probabilities() & (col("scorer") == scorer),
                struct(*_RECENCY_ORDER),
            ),
        )

    predictions = (
        latest_prediction(scorer).alias(name)
        for name, scorer in _ALIGNED_SCORERS.items()
    )
    scores = (
        inputs.outside_scores(spark, data_dir)
        .filter(col("row_no").isNotNull())
        .groupBy("row_no")
        .agg(count("*").alias("n_scores"), *predictions)
    )
    records = inputs.credit_records(spark, data_dir).select(
        "row_no", "id", LABEL, lit(True).alias("is_record")
    )
    found_in = (
        when(isnull("is_record"), "scores")
        .when(isnull("n_scores"), "records")
        .otherwise("both")
    )
    return records.join(scores, "row_no", "full").select(
        "row_no",
        found_in.alias("found_in"),
        "id",
        LABEL,
        zeroifnull("n_scores").alias("n_scores"),
        *_ALIGNED_SCORERS
    )


def export_scorer_predictions(
    spark: SparkSession, data_dir: str, output_dir: PathLike | None = None
) -> DataFrame:
    """Export the latest prediction per scorer and record, with its id, as CSV partitioned by scorer; read it back."""
    valid_scores = inputs.outside_scores(spark, data_dir).filter(
        has_valid_probabilities()
    )
    predictions = valid_scores.select(
        "scorer", "row_no", *_RECENCY_ORDER, _predicted_class().alias("predicted")
    )
    latest = newest_per_key(predictions, ["scorer", "row_no"], _RECENCY_ORDER)
    with_ids = latest.join(
        inputs.credit_records(spark, data_dir).select("row_no", "id"), "row_no"
    )
    with Store(spark, output_dir).transaction() as output:
        output.export(
            SCORER_PREDICTIONS_CSV,
            lambda path: export_csv(with_ids, path, PREDICTION_HEADERS, "scorer"),
        )
    export_dir = output.folder(SCORER_PREDICTIONS_CSV)
    log.info("Predictions per scorer exported to %s", export_dir)
    return read_export(
        with_ids, export_dir, PREDICTION_HEADERS, "scorer"
    ).withColumnRenamed("predicted", LABEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each scorer, including zero counts."""
    return confusion_counts(_load_score_outcomes(spark, data_dir), ["scorer"])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro-averaged precision, recall and F1 for each scorer."""
    return summary_metrics(_load_score_outcomes(spark, data_dir), ["scorer"]).drop(
        "rmse"
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per scorer and class, to show which classes a scorecard misclassifies."""
    return class_metrics(_load_score_outcomes(spark, data_dir), ["scorer"]).drop(
        "squared_error"
    )


def probability_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error between each scorer's probabilities and the one-hot labels."""
    by_scorer = _load_score_outcomes(spark, data_dir).groupBy("scorer")
    return by_scorer.agg(
        F.sum("n").alias("n"), sqrt(F.sum("squared_error") / F.sum("n")).alias("rmse")
    )


def metrics_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's metrics per cleaned occupation, to find segments where it underperforms."""
    records = clean(inputs.credit_records(spark, data_dir), ["occupation", LABEL])
    records = records.withColumn("occupation", category_of("occupation"))
    outcomes = aggregate_score_outcomes(inputs.outside_scores(spark, data_dir), records)
    return summary_metrics(outcomes, ["scorer", "occupation"]).drop(
        "macro_precision", "macro_recall"
    )


def _probability_array() -> Column:
    return array(*PROBABILITY_COLUMNS)


def _predicted_class() -> Column:
    return most_likely_class(_probability_array(), CLASSES)


def _load_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = inputs.credit_records(spark, data_dir).select("row_no", LABEL)
    return aggregate_score_outcomes(inputs.outside_scores(spark, data_dir), labels)
