"""Compare each job that can be expressed in SQL with its reference query in DuckDB."""

import pytest

from panelmend.plans import (
    quality_reports,
)
from tests.helpers import force_large_table_paths, assert_matches_sql


def test_customer_modes_when_distinct_values_exceed_group_limit(spark, hostile_tables):
    with force_large_table_paths(spark, group_limit=6):
        assert_matches_sql(
            quality_reports.customer_modes(spark, hostile_tables),
            "customer_modes",
            hostile_tables,
        )
