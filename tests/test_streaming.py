"""Test each streaming job with out-of-order rows, forcing a restart and a batch replay after every delivery."""

import random
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from panelmend.plans import inputs
from panelmend.plans.schema import RAW_HEADERS
from panelmend.sources.csv_folder import CsvFolder
from panelmend.sources.line_archive import restore_files
from panelmend.sources.store import Store, Transaction
from panelmend.streaming import feed_cleaning, file_loading, monitoring, scoring
from panelmend.streaming.batches import commit_each_batch, run_available_now
from panelmend.streaming.replay import replay_as_stream
from tests import made_up
from tests.helpers import (
    force_large_table_paths,
    assert_matches_sql,
    assert_same_rows,
    accuracy_over_baseline,
    get_physical_plan,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "out")


@pytest.fixture
def records(spark, hostile_tables):
    return inputs.credit_records(spark, hostile_tables)


@pytest.fixture
def deliver_in_pieces(spark, hostile_tables, tmp_path):
    def deliver(table_name, start_job, n_batches=2):
        table = pq.read_table(f"{hostile_tables}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        schema = spark.read.parquet(f"{hostile_tables}/{table_name}.parquet").schema
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        input_dir.mkdir()
        for batch_index in range(n_batches):
            pq.write_table(
                table.take(shuffled_indices[batch_index::n_batches]),
                input_dir / f"{batch_index}.parquet",
            )
            run_with_crash_before_checkpoint(
                lambda: start_job(
                    spark.readStream.schema(schema).parquet(str(input_dir))
                )
            )

    return deliver


def run_with_crash_before_checkpoint(start_job):
    """Crash between the store commit and Spark's checkpoint commit, then restart so that Spark replays the batch."""
    original_commit = Transaction.commit

    def commit_then_fail(transaction):
        original_commit(transaction)
        raise OSError("stopped after commit")

    writer = start_job()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after commit"
    ):
        patch.setattr(Transaction, "commit", commit_then_fail)
        run_available_now(writer)
    run_available_now(start_job())


def test_batch_failing_before_commit_is_applied_exactly_once(spark, store):
    attempts = count()

    def append_batch(batch_df, transaction):
        transaction.append("rows", batch_df)
        if next(attempts) == 1:
            raise OSError("stopped halfway")

    with pytest.raises(StreamingQueryException, match="stopped halfway"):
        run_available_now(
            commit_each_batch(
                replay_as_stream(spark.range(90), "id", store), store, append_batch
            )
        )
    first_batch_ids = sorted(row.id for row in store.read("rows").collect())
    assert (
        first_batch_ids == list(range(len(first_batch_ids)))
        and 0 < len(first_batch_ids) < 90
    )
    run_available_now(
        commit_each_batch(
            replay_as_stream(spark.range(90), "id", store), store, append_batch
        )
    )
    assert_same_rows(store.read("rows"), spark.range(90))
    assert store.snapshot().notes["last_batch"] == 2


def test_replay_spreads_skewed_key_across_files(spark, store):
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 7, id) AS feed_no")
    replay_as_stream(skewed_df, "feed_no", store)
    written_df = spark.read.parquet(str(store.snapshot().folder("inbox")))
    assert_same_rows(written_df, skewed_df)
    assert (
        max(n for _, n in written_df.groupBy("_metadata.file_name").count().collect())
        < 5_000
    )


def test_new_files_are_loaded_exactly_once(spark, hostile_tables, store, tmp_path):
    lines_df = inputs.credit_file_lines(spark, hostile_tables)
    for file_filter in (col("file_name") >= "f", col("file_name") < "f"):
        restore_files(lines_df.filter(file_filter), tmp_path / "inbox")
        run_with_crash_before_checkpoint(
            lambda: file_loading.load_arriving_files(tmp_path / "inbox", store)
        )
    assert_matches_sql(store.read("loaded"), "load_credit_files", hostile_tables)
    assert_matches_sql(store.read("files"), "validate_credit_files", hostile_tables)


def test_files_ignored_by_file_source_are_loaded_when_delivered_alone(
    spark, store, tmp_path
):
    input_dir = tmp_path / "inbox"
    valid_csv = f"{made_up.HEADER}\n{made_up.format_record_line(id='1')}\n"
    input_dir.mkdir()
    for new_files in [
        {},
        {"a.csv": valid_csv},
        {"_b.csv": valid_csv},
        {"zero.csv": "", "_n.txt": "notes"},
    ]:
        for name, content in new_files.items():
            (input_dir / name).write_text(content)
        run_available_now(file_loading.load_arriving_files(input_dir, store))
        assert_same_rows(
            store.read("files"), CsvFolder(spark, input_dir, RAW_HEADERS).validate()
        )
    assert_same_rows(
        store.read("loaded"), CsvFolder(spark, input_dir, RAW_HEADERS).load().records
    )
    assert store.read("loaded").count() == 2


def test_rerun_on_archive_of_hidden_files_loads_new_files_and_rejects_changed_ones(
    spark, tmp_path
):
    def load_archive(folder, **record_ids):
        lines_by_file = {
            f"{name}.csv": [made_up.HEADER, made_up.format_record_line(id=record_id)]
            for name, record_id in record_ids.items()
        }
        lines = [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name in lines_by_file
            for line_no, text in enumerate(lines_by_file[name])
        ]
        data_dir = made_up.write_tables(tmp_path / folder, credit_file_lines=lines)
        return file_loading.stream_load_files(spark, data_dir, tmp_path / "out").select(
            "file_name", "id"
        )

    assert_same_rows(load_archive("first", _a="1"), [("_a.csv", "1")])
    assert_same_rows(
        load_archive("grown", _a="1", b="2"), [("_a.csv", "1"), ("b.csv", "2")]
    )
    with pytest.raises(ValueError, match=r"b\.csv has changed or gone"):
        load_archive("changed", _a="1", b="3")


def test_rerun_ingests_new_messages_and_fails_on_removed_ones(
    spark, hostile_tables, tmp_path
):
    initial_messages = pq.read_table(
        f"{hostile_tables}/credit_feed.parquet"
    ).to_pylist()[:100]
    initial_tables = made_up.write_tables(
        tmp_path / "early", credit_feed=initial_messages
    )
    for data_dir in (initial_tables, hostile_tables, hostile_tables):
        counts_df = monitoring.stream_daily_quality(spark, data_dir, tmp_path / "out")
        assert_matches_sql(counts_df, "stream_daily_quality", data_dir)
    with pytest.raises(ValueError, match="170 rows have changed or gone"):
        monitoring.stream_daily_quality(spark, initial_tables, tmp_path / "out")
    with pytest.raises(
        RuntimeError, match="belongs to the job that does the counting of daily quality"
    ):
        monitoring.stream_flag_outliers(spark, hostile_tables, tmp_path / "out")


def test_stream_fails_to_resume_when_historical_records_change(
    spark, hostile_tables, store, records
):
    feed_df = spark.readStream.schema(
        inputs.credit_feed(spark, hostile_tables).schema
    ).parquet(hostile_tables)
    monitoring.flag_outliers(feed_df, records.filter("row_no > 0"), store)
    monitoring.flag_outliers(
        feed_df, records.repartition(3).filter("row_no >= 1"), store
    )
    with pytest.raises(ValueError, match="stored records have changed"):
        monitoring.flag_outliers(feed_df, records, store)


def test_incremental_cleaning_matches_sql(
    spark, hostile_tables, store, deliver_in_pieces
):
    deliver_in_pieces(
        "credit_feed",
        lambda feed_df: feed_cleaning.clean_feed_incrementally(feed_df, store),
    )
    assert_matches_sql(store.read("cleaned"), "stream_clean_feed", hostile_tables)
    null_id_df = (
        inputs.credit_feed(spark, hostile_tables)
        .filter("id IS NULL")
        .select("feed_no")
        .distinct()
    )
    assert_same_rows(store.read("without_id").select("feed_no"), null_id_df)


def test_incremental_cleaning_matches_sql_without_broadcast_joins(
    spark, hostile_tables, store
):
    with force_large_table_paths(spark, group_limit=1_000):
        cleaned_df = feed_cleaning.stream_clean_feed(spark, hostile_tables, store.root)
        assert_matches_sql(cleaned_df, "stream_clean_feed", hostile_tables)
        assert "Exchange" not in get_physical_plan(cleaned_df)


def test_late_messages_update_forward_filled_values(
    hostile_tables, store, records, deliver_in_pieces
):
    deliver_in_pieces(
        "credit_feed",
        lambda feed_df: feed_cleaning.forward_fill_feed(feed_df, records, store),
        n_batches=4,
    )
    filled_df = store.read("carried").select(
        "feed_no", "customer_id", *feed_cleaning.FORWARD_FILL_FIELDS
    )
    assert_matches_sql(filled_df, "stream_carry_forward", hostile_tables)


def test_each_outlier_is_flagged_once(
    hostile_tables, store, records, deliver_in_pieces
):
    deliver_in_pieces(
        "credit_feed", lambda feed_df: monitoring.flag_outliers(feed_df, records, store)
    )
    assert_matches_sql(store.read("flags"), "stream_flag_outliers", hostile_tables)


def test_daily_quality_counts_each_message_once(
    hostile_tables, store, deliver_in_pieces
):
    deliver_in_pieces(
        "credit_feed", lambda feed_df: monitoring.count_daily_quality(feed_df, store)
    )
    assert_matches_sql(
        store.read("daily_quality"), "stream_daily_quality", hostile_tables
    )


def test_streaming_predictions_beat_majority_class_baseline(spark, medium_tables):
    labels_df = (
        inputs.credit_feed(spark, medium_tables)
        .select("feed_no", "credit_score")
        .distinct()
    )
    scores_df = scoring.stream_score_feed(spark, medium_tables).join(
        labels_df, "feed_no"
    )
    assert accuracy_over_baseline(scores_df.select("credit_score", "predicted")) >= 0.05
