"""Tests that compare the approximate, sketch-based reports with exact values."""

from math import ceil, floor

import pytest
from panelmend.plans.quality_reports import approx_column_profile
from panelmend.plans.schema import PARSED_FIELDS
from tests import made_up
from tests.helpers import assert_same_rows, run_reference_sql


@pytest.fixture(params=["hostile_tables", "medium_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_parsed_columns(data_dir):
    column_names, rows = run_reference_sql("parse_raw_records", data_dir)
    return dict(zip(column_names, zip(*rows)))


def assert_near_quantile(estimate, values, quantile, tolerance):
    sorted_values, n = sorted(values), len(values)
    assert (
        sorted_values[ceil((quantile - tolerance) * n) - 1]
        <= estimate
        <= sorted_values[floor((quantile + tolerance) * n)]
    )


def test_approx_column_profile_is_within_tolerance(spark, data_dir):
    columns = collect_parsed_columns(data_dir)
    profile = approx_column_profile(spark, data_dir).collect()
    assert sorted(row.field for row in profile) == sorted(set(columns) - {"row_no"})
    for row in profile:
        values = [value for value in columns[row.field] if value is not None]
        assert row.n_values == len(values)
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.05, abs=2)
        for estimate, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            if isinstance(values[0], str):
                assert estimate is None
            else:
                assert_near_quantile(estimate, values, quantile, 0.002)


@pytest.mark.parametrize("n_rows", [0, 3])
def test_approx_column_profile_handles_empty_and_all_null_columns(
    spark, tmp_path, n_rows
):
    data_dir = made_up.write_tables(
        tmp_path, credit_records=[{"row_no": n, "age": "_"} for n in range(n_rows)]
    )
    expected = [(field, 0, 0, None, None, None) for field in PARSED_FIELDS]
    assert_same_rows(approx_column_profile(spark, data_dir), expected)
