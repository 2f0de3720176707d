"""Tests that generated methods stay below the JIT size limit, above which wide projections silently run much slower."""

import re

import pytest

from panelmend.plans import inputs
from panelmend.plans.cleaning import clean_in_calendar_order
from panelmend.plans.parsing import parse_raw_records
from panelmend.plans.quality_reports import raw_quality_profile, repair_change_log
from panelmend.plans.schema import RAW_HEADERS
from panelmend.sources.csv_folder import CsvFolder
from tests.helpers import settings

JIT_HUGE_METHOD_LIMIT = 8_000


def delivered_records(spark, data_dir):
    return (
        CsvFolder(spark, inputs.restore_archived_files(spark, data_dir), RAW_HEADERS)
        .load()
        .records
    )


@pytest.mark.parametrize(
    "job",
    [
        delivered_records,
        parse_raw_records,
        clean_in_calendar_order,
        repair_change_log,
        raw_quality_profile,
    ],
)
def test_generated_methods_stay_below_jit_limit(spark, small_tables, capsys, job):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        job(spark, small_tables).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert 0 < max(method_sizes) < JIT_HUGE_METHOD_LIMIT
