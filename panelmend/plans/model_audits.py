"""Audits of the credit score model: data leakage, generalisation, feature importance and feature drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lit,
    log,
    sequence,
    to_json,
    try_divide,
    when,
)

from panelmend.functions.classes import label_index
from panelmend.functions.literals import create_literal_df
from panelmend.ml.classifier import Classifier
from panelmend.ml.training import TrainingOptions
from panelmend.operators.encoding import (
    ACTIVE_FEATURES,
    unpivot_categories,
    category_of,
)
from panelmend.operators.sampling import TEST, TRAIN, shuffled
from panelmend.plans import inputs
from panelmend.plans.cleaning import clean
from panelmend.plans.model_input import (
    IMPORTANCE,
    SEED,
    TEST_SET,
    build_cleaned_features,
    build_cleaned_feed_features,
    is_labelled,
    with_customer_split,
)
from panelmend.plans.modelling import (
    DEFAULT_OPTIONS,
    evaluate,
    evaluation_report,
    train,
    train_on_records,
)
from panelmend.plans.schema import CATEGORICAL_FEATURES, CLASSES, CUSTOMER, LABEL
from panelmend.sources.scratch import stage
from panelmend.sources.storage import PathLike
from panelmend.sources.store import Store

# Lower bound on category shares in the population stability index (PSI), so the logarithm stays defined when a
# category is missing from one distribution.
_PSI_EPSILON = 1e-4


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test rows that share an id, a customer or an entire feature vector with a training row."""
    records = build_cleaned_features(
        inputs.credit_records(spark, data_dir), [CUSTOMER]
    ).filter(is_labelled())
    records = records.withColumn(
        "model_input", to_json(array(*map(category_of, CATEGORICAL_FEATURES)))
    )
    value_stats = (
        records.unpivot("split", ["id", CUSTOMER, "model_input"], "shared", "value")
        .groupBy("shared", "value")
        .agg(
            count_if(col("split") == TEST).alias("n_test"),
            bool_or(col("split") == TRAIN).alias("trained"),
        )
    )
    n_leaked = when(col("trained") & col("value").isNotNull(), col("n_test")).otherwise(
        0
    )
    totals = value_stats.groupBy("shared").agg(
        F.sum("n_test").alias("n_test"), F.sum(n_leaked).alias("n_leaked")
    )
    return totals.withColumn("leaked_share", col("n_leaked") / col("n_test"))


def evaluate_on_unseen_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: PathLike | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Train and evaluate with 20% of customers held out, to measure model performance on new applicants."""
    with Store(spark, output_dir).transaction() as output:
        cleaned = clean(
            inputs.credit_records(spark, data_dir),
            ["id", CUSTOMER, *CATEGORICAL_FEATURES, LABEL],
        )
        model = train(
            with_customer_split(stage(cleaned, "features")), ["row_no"], output, options
        )
        evaluate(model, ["row_no"], output)
    return evaluation_report(output)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: PathLike | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Train a model and rank features by permutation importance: the drop in test accuracy when each is permuted."""
    with Store(spark, output_dir).transaction() as output:
        model = train_on_records(
            inputs.credit_records(spark, data_dir), output, options
        )
        n_test = output.notes["n_test"]
        n_correct, *permuted_counts = count_correct_with_permuted_features(
            model, output.read(TEST_SET), n_test
        )
        ranked = sorted(
            zip(CATEGORICAL_FEATURES, permuted_counts, strict=True),
            key=lambda entry: entry[1],
        )
        rows = [
            {
                "feature": feature,
                "n_test": n_test,
                "accuracy": n_correct / n_test,
                "shuffled_accuracy": n / n_test,
                "importance": n_correct / n_test - n / n_test,
                "importance_rank": rank,
            }
            for rank, (feature, n) in enumerate(ranked, start=1)
        ]
        metric_ddl = "accuracy double, shuffled_accuracy double, importance double, importance_rank int"
        return output.replace(
            IMPORTANCE,
            create_literal_df(
                spark, rows, f"feature string, n_test bigint, {metric_ddl}"
            ),
        )


def count_correct_with_permuted_features(
    model: Classifier, test_set: DataFrame, n_test: int, seed: int = SEED
) -> list[int]:
    """Count correct predictions on the encoded test set: first the baseline, then with each feature permuted in turn.

    Rows are randomly ordered and each takes the feature value of the previous row (a circular shift). One self-join
    covers all features, because an encoded row has exactly one active index per feature, in feature order.
    """
    ordered = stage(
        shuffled(
            test_set.select("row_no", "label_index", ACTIVE_FEATURES), ["row_no"], seed
        ),
        "ring",
    )
    shifted = ordered.select(
        (col("position") % n_test + 1).alias("position"),
        col(ACTIVE_FEATURES).alias("lent"),
    )
    feature_indices = sequence(lit(-1), lit(len(model.encoder.vocabulary.features) - 1))
    variants = ordered.join(shifted, "position").withColumn(
        "shuffled", explode(feature_indices)
    )
    permuted = expr(
        f"transform({ACTIVE_FEATURES}, (own, number) -> if(number = shuffled, lent[number], own))"
    )
    is_correct = label_index(col("predicted"), CLASSES) == col("label_index")
    counts = (
        model.score(variants.withColumn(ACTIVE_FEATURES, permuted))
        .groupBy("shuffled")
        .agg(count_if(is_correct))
    )
    return [n_correct for _, n_correct in sorted(counts.collect())]


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's drift between the stored records and the feed, to decide when to retrain.

    `unseen_share` is the fraction of messages whose category is absent from the stored records. `stability_index` is
    the population stability index of the two distributions; lenders commonly act on values above 0.25.
    """
    baseline = clean(
        inputs.credit_records(spark, data_dir), CATEGORICAL_FEATURES, keep=()
    )
    incoming = build_cleaned_feed_features(inputs.credit_feed(spark, data_dir)).select(
        *CATEGORICAL_FEATURES
    )
    combined = baseline.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    per_category = unpivot_categories(
        combined, CATEGORICAL_FEATURES, ["is_new"]
    ).groupBy("feature", "category")
    counts = per_category.agg(
        count_if(~col("is_new")).alias("n_old"), count_if("is_new").alias("n_new")
    )
    counts = stage(counts, "category-counts")

    totals = counts.groupBy("feature").agg(
        F.sum("n_old").alias("all_old"), F.sum("n_new").alias("all_new")
    )
    old_share = try_divide("n_old", "all_old")
    new_share = try_divide("n_new", "all_new")
    is_unseen = col("n_old") == 0
    return (
        counts.join(broadcast(totals), "feature")
        .groupBy("feature")
        .agg(
            count_if(is_unseen).alias("n_unseen_categories"),
            F.sum(is_unseen.cast("int") * new_share).alias("unseen_share"),
            F.sum(_psi_term(old_share, new_share)).alias("stability_index"),
        )
    )


def _psi_term(old_share: Column, new_share: Column) -> Column:
    old, new = (
        when(share < _PSI_EPSILON, _PSI_EPSILON).otherwise(share)
        for share in (old_share, new_share)
    )
    return (new - old) * log(new / old)
