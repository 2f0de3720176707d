from contextlib import nullcontext

import pytest

from panelmend.functions.literals import create_literal_df
from panelmend.operators.encoding import Vocabulary, fit_ranges, min_max_scale
from tests.helpers import force_large_table_paths, assert_same_rows


def create_features_df(spark, rows):
    records = [
        {"id": row_id, "job": job, "mix": mix} for row_id, (job, mix) in enumerate(rows)
    ]
    return create_literal_df(spark, records, "id int, job string, mix string")


@pytest.fixture(scope="module")
def vocabulary(spark):
    rows = [("cook", "Good"), ("Nurse", "Good"), (None, "Bad"), ("Unknown", "Bad ")]
    return Vocabulary.fit(create_features_df(spark, rows), ["mix", "job"])


def test_indicators_are_indexed_by_feature_then_code_point(vocabulary):
    indicators = [
        "mix_Bad",
        "mix_Bad ",
        "mix_Good",
        "job_Nurse",
        "job_Unknown",
        "job_cook",
    ]
    assert vocabulary.size == 6
    entries_df = vocabulary.entries.select("feature_index", "indicator", "n")
    assert_same_rows(entries_df, zip(range(6), indicators, [1, 1, 2, 1, 2, 1]))


@pytest.mark.parametrize("huge", [False, True], ids=["inline", "joined"])
def test_unseen_categories_set_no_indicator(spark, vocabulary, huge):
    features_df = create_features_df(
        spark, [("cook", "Good"), (None, "Good"), ("Pilot", "Good"), ("Pilot", None)]
    )
    with force_large_table_paths(spark, 2) if huge else nullcontext():
        encoded_df = vocabulary.encode(features_df, ["id"]).select(
            "id", "active_features"
        )
        assert_same_rows(encoded_df, [(0, [2, 5]), (1, [2, 4]), (2, [2]), (3, [])])


def test_whole_stage_codegen_has_no_linear_category_lookup(
    spark, vocabulary, tmp_path, capsys
):
    create_features_df(spark, [("cook", "Good"), ("Pilot", None)]).write.parquet(
        str(tmp_path / "rows")
    )
    encoded_df = vocabulary.encode(
        spark.read.parquet(str(tmp_path / "rows")), ["id"]
    ).select("id", "active_features")
    encoded_df.explain("codegen")
    generated_code = capsys.readouterr().out
    assert "processNext" in generated_code and "keyArray" not in generated_code
    assert_same_rows(encoded_df, [(0, [2, 5]), (1, [])])


def test_min_max_scaling(spark):
    columns = {
        "usual": [2, 4, 6],
        "constant": [3, None, 3],
        "blank": [None] * 3,
        "vast": [-1.5e308, 0, 1.5e308],
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_literal_df(
        spark, [dict(zip(columns, row)) for row in zip(*columns.values())], schema
    )
    scaled_df = df.withColumns(min_max_scale(fit_ranges(df, list(columns))))
    assert_same_rows(
        scaled_df,
        [(0.0, 0.0, None, 0.0), (0.5, None, None, 0.5), (1.0, 0.0, None, 1.0)],
    )
