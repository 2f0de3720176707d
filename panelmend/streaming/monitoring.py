"""Streaming monitors for feed outliers, feed data quality and external scorer performance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from panelmend.operators.digests import Digest
from panelmend.operators.metrics import add_up_outcomes, summary_metrics
from panelmend.operators.outliers import FallbackScales, robust_zscore
from panelmend.plans import inputs
from panelmend.plans.cleaning import MAD_RULES
from panelmend.plans.outlier_reports import SCORED_FIELDS
from panelmend.plans.parsing import parsed_columns, typed
from panelmend.plans.recleaning import SPREADS, store_spreads
from panelmend.plans.schema import CUSTOMER, LABEL, PARSED_FIELDS
from panelmend.plans.scorecards import aggregate_score_outcomes
from panelmend.sources.storage import PathLike
from panelmend.sources.store import Store, Transaction
from panelmend.streaming.batches import (
    commit_each_batch,
    run_available_now,
    deduplicate_messages,
    join_stored_table,
)
from panelmend.streaming.replay import replay_as_stream

FLAGS = "flags"
MESSAGE_QUALITY = "message_quality"
DAILY_QUALITY = "daily_quality"
DAILY_OUTCOMES = "daily_outcomes"
LABELS = "labels"

_OUTLIER_FLAGGING_JOB = "flagging of outliers"
_DAILY_QUALITY_JOB = "counting of daily quality"
_SCORER_TRACKING_JOB = "tracking of scorers"
_SCORER_DAY_KEYS = ("scorer", "scored_day")
_QUALITY_COUNTS = (
    "n_delivered",
    "n_records",
    "n_no_customer",
    "n_null_cells",
    "n_invalid_cells",
    "n_dirty_records",
)


def flag_outliers(
    feed_df: DataFrame, history_df: DataFrame, store: Store
) -> DataStreamWriter:
    """Append to the `flags` table every value that violates its outlier rule, given the customer's history.

    The median and MAD statistics of `history_df` are stored on the first run and are never updated by messages.
    """
    store, history_df = store.owned_by(_OUTLIER_FLAGGING_JOB), history_df.select(
        "row_no", CUSTOMER, *SCORED_FIELDS
    )
    store.start_from(
        history_df, lambda txn, digest: store_spreads(history_df, digest.n_rows, txn)
    )
    fallback_scales = store.snapshot().notes["fallbacks"]
    flags = array_compact(
        array(*(_build_outlier_flag(field, fallback_scales) for field in SCORED_FIELDS))
    )

    def append_flags(batch_df: DataFrame, txn: Transaction) -> None:
        new_df = deduplicate_messages(batch_df, "feed_no", txn, FLAGS)
        matched_df = join_stored_table(
            new_df, batch_df, txn, SPREADS, CUSTOMER, "inner"
        )
        txn.append(FLAGS, matched_df.select("feed_no", inline(flags)))

    observed = struct(*parsed_columns(SCORED_FIELDS)).alias("observed")
    return commit_each_batch(
        feed_df.select("feed_no", CUSTOMER, observed), store, append_flags
    )


def count_daily_quality(feed_df: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the `daily_quality` table: counts of deliveries, distinct messages and null or invalid cells by send date."""
    n_non_null = _count_non_null([col(field) for field in PARSED_FIELDS])
    n_valid = _count_non_null([typed(field) for field in PARSED_FIELDS])
    quality_df = feed_df.select(
        "feed_no",
        coalesce(to_date("sent_at").cast("string"), lit("unknown")).alias("sent_day"),
        col(CUSTOMER).isNull().cast("int").alias("n_no_customer"),
        (len(PARSED_FIELDS) - n_non_null).alias("n_null_cells"),
        (n_non_null - n_valid).alias("n_invalid_cells"),
    )

    def update_daily_counts(batch_df: DataFrame, txn: Transaction) -> None:
        new_df = txn.append(
            MESSAGE_QUALITY,
            deduplicate_messages(batch_df, "feed_no", txn, MESSAGE_QUALITY),
        )
        counts_df = new_df.withColumns(
            {
                "n_records": lit(1),
                "n_dirty_records": (col("n_invalid_cells") > 0).cast("int"),
            }
        )
        deliveries_df = batch_df.select("sent_day", lit(1).alias("n_delivered"))
        counts_df = counts_df.unionByName(deliveries_df, allowMissingColumns=True)
        if DAILY_QUALITY in txn:
            counts_df = counts_df.unionByName(
                txn.read(DAILY_QUALITY), allowMissingColumns=True
            )
        totals_df = counts_df.groupBy("sent_day").agg(
            *(F.sum(name).alias(name) for name in _QUALITY_COUNTS)
        )
        txn.replace(DAILY_QUALITY, totals_df.fillna(0))

    return commit_each_batch(
        quality_df, store.owned_by(_DAILY_QUALITY_JOB), update_daily_counts
    )


def track_scorers(
    scores_df: DataFrame, records_df: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain the `daily_outcomes` table, from which `summary_metrics` derives the metrics per scorer and day."""
    store = store.owned_by(_SCORER_TRACKING_JOB)
    labels_df = records_df.select("row_no", LABEL)

    def store_labels(txn: Transaction, digest: Digest) -> None:
        txn.replace_keyed(LABELS, labels_df, ["row_no"], digest.n_rows)

    def update_daily_outcomes(batch_df: DataFrame, txn: Transaction) -> None:
        outcomes_df = aggregate_score_outcomes(
            batch_df, txn.rows_for(LABELS, batch_df), _SCORER_DAY_KEYS
        ).drop("row_no")
        if DAILY_OUTCOMES in txn:
            outcomes_df = outcomes_df.unionByName(txn.read(DAILY_OUTCOMES))
        txn.replace(DAILY_OUTCOMES, add_up_outcomes(outcomes_df, _SCORER_DAY_KEYS))

    store.start_from(labels_df, store_labels)
    dated_scores_df = scores_df.filter(col("scored_at").isNotNull()).withColumn(
        "scored_day", to_date("scored_at")
    )
    return commit_each_batch(dated_scores_df, store, update_daily_outcomes)


def stream_flag_outliers(
    spark: SparkSession, data_dir: str, output_dir: PathLike | None = None
) -> DataFrame:
    """Replay the feed through `flag_outliers`, using the stored records as history, and return the flags."""
    store = Store(spark, output_dir).owned_by(_OUTLIER_FLAGGING_JOB)
    feed_df = inputs.credit_feed(spark, data_dir).select(
        "feed_no", CUSTOMER, *SCORED_FIELDS
    )
    run_available_now(
        flag_outliers(
            replay_as_stream(feed_df, "feed_no", store),
            inputs.credit_records(spark, data_dir),
            store,
        )
    )
    return store.read(FLAGS)


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: PathLike | None = None
) -> DataFrame:
    """Replay the feed through `count_daily_quality` and return the daily counts."""
    store = Store(spark, output_dir).owned_by(_DAILY_QUALITY_JOB)
    feed_df = inputs.credit_feed(spark, data_dir).select(
        "feed_no", "sent_at", *PARSED_FIELDS
    )
    run_available_now(
        count_daily_quality(replay_as_stream(feed_df, "feed_no", store), store)
    )
    return store.read(DAILY_QUALITY)


def stream_scorer_metrics(
    spark: SparkSession, data_dir: str, output_dir: PathLike | None = None
) -> DataFrame:
    """Replay the external scores through `track_scorers` and return each scorer's daily accuracy, macro F1 and RMSE."""
    store = Store(spark, output_dir).owned_by(_SCORER_TRACKING_JOB)
    scores_df = replay_as_stream(
        inputs.outside_scores(spark, data_dir), "score_no", store
    )
    run_available_now(
        track_scorers(scores_df, inputs.credit_records(spark, data_dir), store)
    )
    return summary_metrics(store.read(DAILY_OUTCOMES), _SCORER_DAY_KEYS).drop(
        "macro_precision", "macro_recall"
    )


def _build_outlier_flag(field: str, fallback_scales: FallbackScales) -> Column:
    observed = col("observed")[field]
    stats = col(field)
    zscore = robust_zscore(
        observed, stats["median_value"], stats["mad"], lit(fallback_scales[field])
    )
    flag = struct(
        lit(field).alias("field"),
        CUSTOMER,
        observed.alias("observed"),
        zscore.alias("z"),
    )
    return when(MAD_RULES[field].is_broken_by(zscore), flag)


def _count_non_null(columns: list[Column]) -> Column:
    return sum(column.isNotNull().cast("int") for column in columns)
