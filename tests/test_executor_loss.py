"""Tests that results remain correct after executors lose their shuffle files and cached blocks."""

import numpy as np
from panelmend.plans import inputs
from panelmend.plans.cleaning import clean
from tests.helpers import (
    force_large_table_paths,
    assert_matches_sql,
    simulate_executor_loss,
)


def test_sliced_customers_are_recomputed_deterministically(spark, hostile_tables):
    with force_large_table_paths(spark):
        repaired_df = clean(
            inputs.credit_records(spark, hostile_tables),
            ["customer_id", "credit_history_age"],
        )
        repaired_df.collect()
        simulate_executor_loss(spark)
        assert_matches_sql(repaired_df, "rebuild_credit_history", hostile_tables)
