"""Tests for merging and recleaning, using synthetic records."""

from datetime import datetime
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, udf
from panelmend.sources.store import Store, Transaction
from panelmend.streaming.feed_cleaning import stream_clean_feed
from tests import made_up
from tests.helpers import assert_matches_sql, assert_same_rows


def make_card_records(card_counts):
    entries = [
        (customer, step, str(value))
        for customer, values in card_counts.items()
        for step, value in enumerate(values)
    ]
    return [
        {
            "row_no": row_no,
            "id": f"{customer}{step}",
            "customer_id": customer,
            "num_credit_card": value,
        }
        for row_no, (customer, step, value) in enumerate(entries)
    ]


def make_message(feed_no, record_id, day=None, **fields):
    return {
        "feed_no": feed_no,
        "sent_at": day and datetime(2025, 9, day),
        "id": record_id,
        **fields,
    }


@pytest.fixture
def calmed_customer(tmp_path):
    """Write tables whose feed removes the largest MAD, lowering the fallback scale of a customer absent from the feed."""
    records = make_card_records(
        {
            "wild": [0, 10, 20],
            "unmentioned": [5, 5, 9],
            "left": [7, "_"],
            "steady": [1, 2, 3],
        }
    )
    feed = [
        make_message(1, "wild2", customer_id="wild", num_credit_card="10"),
        make_message(2, "left0", customer_id="joined", num_credit_card="7"),
    ]
    return made_up.write_tables(
        tmp_path / "tables", credit_records=records, credit_feed=feed
    )


def test_batch_upserts_versions_and_cleaned_tables_concurrently(
    spark, calmed_customer, monkeypatch
):
    original_upsert = Transaction.upsert
    barrier = Barrier(2, timeout=120)

    def upsert_with_barrier(txn, name, *args, **kwargs):
        if name in ("versions", "cleaned"):
            barrier.wait()
        original_upsert(txn, name, *args, **kwargs)

    monkeypatch.setattr(Transaction, "upsert", upsert_with_barrier)
    assert_matches_sql(
        stream_clean_feed(spark, calmed_customer), "stream_clean_feed", calmed_customer
    )


def test_upsert_with_key_source_computes_rows_once(spark, tmp_path):
    n_udf_calls = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_calls(value):
        n_udf_calls.add(1)
        return value

    with Store(spark, tmp_path).transaction() as txn:
        for start in (0, 2):
            source_df = spark.range(start, start + 3)
            txn.upsert(
                "t",
                source_df.withColumn("value", count_calls(col("id") + start)),
                ["id"],
                source=source_df,
            )
    assert_same_rows(txn.read("t"), [(0, 0), (1, 1), (2, 4), (3, 5), (4, 6)])
    assert n_udf_calls.value == 6


@pytest.mark.parametrize("job", [stream_clean_feed])
def test_cleaning_jobs_do_not_store_pii_columns(spark, job, tmp_path):
    # The name and SSN are synthetic.
    pii_fields = {"customer_id": "C", "full_name": "Testa Person", "ssn": "000-00-0000"}
    tables = {
        "credit_records": [{"row_no": 1, **pii_fields}],
        "credit_feed": [make_message(1, "a", **pii_fields)],
    }
    assert (
        job(
            spark, made_up.write_tables(tmp_path / "tables", **tables), tmp_path / "out"
        ).count()
        == 1
    )
    stored_columns = {
        name
        for file in (tmp_path / "out").rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert "customer_id" in stored_columns and not stored_columns & {"full_name", "ssn"}
