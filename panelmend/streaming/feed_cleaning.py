"""Clean feed messages incrementally. A late message is inserted in send order and later rows are recomputed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from panelmend.operators.digests import Digest
from panelmend.operators.panel import Panel
from panelmend.operators.repair import fill_forward
from panelmend.operators.skew import prepare_for_skew_join
from panelmend.operators.versions import newest_per_key
from panelmend.plans import inputs
from panelmend.plans.cleaning import CLEANED, SALARY
from panelmend.plans.parsing import parsed_columns
from panelmend.plans.recleaning import merge_and_reclean
from panelmend.plans.schema import CUSTOMER, MONTHS_PER_CUSTOMER, PARSED_FIELDS
from panelmend.sources.scratch import stage
from panelmend.sources.storage import PathLike
from panelmend.sources.store import Store, Transaction
from panelmend.streaming.batches import LAST_BATCH, commit_each_batch, run_available_now
from panelmend.streaming.replay import replay_as_stream

CARRIED = "carried"
LAST_KNOWN = "last_known"
FORWARD_FILL_FIELDS = ("occupation", "credit_mix", SALARY)

_SEND_ORDER = ("sent_at", "feed_no")
_CLEANING_JOB = "cleaning of the feed"
_FORWARD_FILL_JOB = "carrying forward of values"


def clean_feed_incrementally(feed_df: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the `cleaned` table so that it matches a full cleaning of each id's latest version, in send order."""

    def reclean_batch(messages: DataFrame, output: Transaction) -> None:
        if LAST_BATCH not in output.notes:
            output.forget(CLEANED)
        merge_and_reclean(messages, output, order=_SEND_ORDER, keep=["feed_no"])

    return commit_each_batch(
        feed_df.select(*_SEND_ORDER, *PARSED_FIELDS),
        store.owned_by(_CLEANING_JOB),
        reclean_batch,
    )


def forward_fill_feed(
    feed_df: DataFrame, history_df: DataFrame, store: Store
) -> DataStreamWriter:
    """Upsert each message into the `carried` table, forward-filling nulls from the customer's last known values.

    `history_df` is ordered before all messages. Each row keeps its original values in `own` so it can be recomputed.
    """
    store = store.owned_by(_FORWARD_FILL_JOB)

    def write_last_known(output: Transaction, digest: Digest) -> None:
        output.replace_keyed(
            LAST_KNOWN,
            _get_last_known_values(history_df),
            [CUSTOMER],
            digest.n_rows // MONTHS_PER_CUSTOMER,
        )

    store.start_from(
        history_df.select("row_no", CUSTOMER, *FORWARD_FILL_FIELDS), write_last_known
    )
    messages = feed_df.select(
        *_SEND_ORDER, CUSTOMER, *parsed_columns(FORWARD_FILL_FIELDS)
    )
    return commit_each_batch(messages, store, _recompute_forward_fill)


def stream_clean_feed(
    spark: SparkSession, data_dir: str, output_dir: PathLike | None = None
) -> DataFrame:
    """Replay the feed through `clean_feed_incrementally` and return the cleaned table."""
    store = Store(spark, output_dir).owned_by(_CLEANING_JOB)
    messages = inputs.credit_feed(spark, data_dir).select(*_SEND_ORDER, *PARSED_FIELDS)
    run_available_now(
        clean_feed_incrementally(replay_as_stream(messages, "feed_no", store), store)
    )
    return store.read(CLEANED)


def stream_carry_forward(
    spark: SparkSession, data_dir: str, output_dir: PathLike | None = None
) -> DataFrame:
    """Replay the feed through `forward_fill_feed`, seeded with the stored records, and return the filled messages."""
    store = Store(spark, output_dir).owned_by(_FORWARD_FILL_JOB)
    messages = inputs.credit_feed(spark, data_dir).select(
        *_SEND_ORDER, CUSTOMER, *FORWARD_FILL_FIELDS
    )
    run_available_now(
        forward_fill_feed(
            replay_as_stream(messages, "feed_no", store),
            inputs.credit_records(spark, data_dir),
            store,
        )
    )
    return store.read(CARRIED).select("feed_no", CUSTOMER, *FORWARD_FILL_FIELDS)


def _get_last_known_values(history_df: DataFrame) -> DataFrame:
    parsed_df = history_df.filter(col(CUSTOMER).isNotNull()).select(
        "row_no", CUSTOMER, *parsed_columns(FORWARD_FILL_FIELDS)
    )
    last_non_null = (
        max_by(field, when(col(field).isNotNull(), col("row_no"))).alias(field)
        for field in FORWARD_FILL_FIELDS
    )
    return parsed_df.groupBy(CUSTOMER).agg(*last_non_null)


def _recompute_forward_fill(messages: DataFrame, output: Transaction) -> None:
    """Recompute each customer's forward fill from their earliest new message, seeded with the preceding filled row."""
    sort_key = struct(*_SEND_ORDER)
    original_values = {"own": struct(*FORWARD_FILL_FIELDS)}
    start_keys_df = messages.groupBy(CUSTOMER).agg(F.min(sort_key).alias("start"))
    stored_df = (
        output.rows_for(CARRIED, messages)
        if CARRIED in output
        else messages.withColumns(original_values).limit(0)
    )
    # History rows have null sent_at and feed_no, so they sort before every message.
    state_df = stored_df.unionByName(
        output.rows_for(LAST_KNOWN, messages), allowMissingColumns=True
    )
    state_df = state_df.join(prepare_for_skew_join(start_keys_df), CUSTOMER)

    preceding_df = state_df.filter(sort_key < col("start")).select(messages.columns)
    seed_df = newest_per_key(preceding_df, [CUSTOMER], _SEND_ORDER)
    affected_df = state_df.filter(sort_key >= col("start")).select(
        *_SEND_ORDER, CUSTOMER, "own.*"
    )
    unfilled_df = (
        affected_df.unionByName(messages).distinct().withColumns(original_values)
    )
    fill_input_df = stage(
        unfilled_df.unionByName(seed_df, allowMissingColumns=True), "sequence"
    )
    filled_df = fill_forward(
        Panel.of(fill_input_df, [CUSTOMER], _SEND_ORDER), FORWARD_FILL_FIELDS
    ).rows()
    output.upsert(
        CARRIED,
        stage(filled_df.filter(col("own").isNotNull()), "filled"),
        [CUSTOMER, "feed_no"],
    )
