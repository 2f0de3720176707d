import csv
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, transform

from panelmend.functions import classes, csv_fields, lists, numbers, text
from panelmend.functions.literals import create_literal_df
from tests import helpers

CLASSES = ("Good", "Poor", "Standard")


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_literal_df(
        spark, [{"value": value} for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_cases_in_both_ansi_modes(spark, function, cases, data_type="string"):
    for ansi_enabled in (True, False):
        with helpers.settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert (
                dict(
                    zip(
                        cases,
                        evaluate_column_function(spark, function, cases, data_type),
                    )
                )
                == cases
            )


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "5": 5.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "310.": 310.0,
        "2.5E2": 250.0,
        "007": 7.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "1,250",
        "1.2.3",
        "\t7",
        "7\n",
        "٣",
        "4_",
        None,
    ]
    assert_cases_in_both_ansi_modes(
        spark, numbers.parse_number, valid | dict.fromkeys(invalid)
    )


def test_parse_number_normalizes_negative_zero(spark):
    [zero] = evaluate_column_function(spark, numbers.parse_number, ["-0.0"])
    assert math.copysign(1, zero) == 1


def test_parse_noisy_number_removes_underscores(spark):
    assert_cases_in_both_ansi_modes(
        spark,
        numbers.parse_noisy_number,
        {"28_": 28.0, "__10000__": 10000.0, "-5_00": -500.0, "_": None},
    )


def test_parse_number_with_stricter_patterns(spark):
    plain_decimal_cases = {".5": 0.5, "+3": 3.0, "5.": None, "1e5": None, " 4": None}
    assert_cases_in_both_ansi_modes(
        spark,
        lambda col: numbers.parse_number(col, numbers.PLAIN_DECIMAL_PATTERN),
        plain_decimal_cases,
    )
    assert_cases_in_both_ansi_modes(
        spark,
        lambda col: numbers.parse_number(col, numbers.INTEGER_PATTERN),
        {" +28 ": 28.0, "28.0": None, "2e1": None},
    )


def test_truncate_rounds_toward_zero_and_returns_null_on_overflow(spark):
    assert_cases_in_both_ansi_modes(
        spark,
        numbers.truncate,
        {5.5: 5, -1.5: -1, -(2.0**63): -(2**63), 2.0**63: None, -1e19: None},
        "double",
    )


def test_mask_range_bounds_are_inclusive(spark):
    assert_cases_in_both_ansi_modes(
        spark,
        lambda col: numbers.mask_range(col, 1, 100),
        {0: None, 1: 1, 100: 100, 101: None},
        "bigint",
    )


def test_ratio_handles_zero_denominator(spark):
    cases = {3.0: math.inf, -3.0: -math.inf, 0.0: 0.0, None: None}
    assert_cases_in_both_ansi_modes(
        spark, lambda col: numbers.ratio(col, lit(0.0)), cases, "double"
    )


def test_duration_to_months(spark):
    cases = {
        "22 Years and 1 Months": 265,
        "about 1 Years and 14 Months, not 9 Years and 9 Months": 26,
        "6 years and 2 months": None,
        "6 Years and  2 Months": None,
        "999999999999999999 Years and 1 Months": None,
        "NA": None,
    }
    assert_cases_in_both_ansi_modes(spark, text.duration_to_months, cases)


def test_month_number_parses_full_month_names(spark):
    cases = {
        "January": 1,
        "DECEMBER": 12,
        "Jan": None,
        "May ": None,
        "Aprİl": None,
        None: None,
    }
    assert_cases_in_both_ansi_modes(spark, text.month_number, cases)


def test_mask_pattern_requires_full_match(spark):
    cases = {"Low_spend": "Low_spend", "Low spend": None, "Low\n": None, "": None}
    assert_cases_in_both_ansi_modes(
        spark, lambda col: text.mask_pattern(col, "[A-Za-z_]+"), cases
    )


def test_list_length_and_entry_from_end(spark):
    def get_last_entries(col):
        return array(
            *(
                lists.entry_from_end(lists.split_list_entries(col), position)
                for position in (1, 2, 3, 4)
            )
        )

    assert_cases_in_both_ansi_modes(
        spark,
        lambda col: lists.list_length(lists.split_list_entries(col)),
        {"A, B, and C": 3, ", ": 2, "": 1, None: 0},
    )
    assert_cases_in_both_ansi_modes(
        spark,
        get_last_entries,
        {
            "A, B, and C": ["C", "B", "A", None],
            "A,B, and auto": ["uto", "A,B", None, None],
        },
    )


def test_most_likely_class_breaks_ties_by_class_order(spark):
    probabilities = [[0.2, 0.5, 0.3], [0.1, 0.45, 0.45], [0.3, 0.3, 0.3]]
    predictions = evaluate_column_function(
        spark,
        lambda col: classes.most_likely_class(col, CLASSES),
        probabilities,
        "array<double>",
    )
    assert predictions == ["Poor", "Poor", "Good"]
    assert evaluate_column_function(
        spark, classes.is_tied, probabilities, "array<double>"
    ) == [False, True, True]


def test_labels_are_encoded_in_class_order(spark):
    assert_cases_in_both_ansi_modes(
        spark,
        lambda label: classes.label_index(label, CLASSES),
        {"Good": 0, "Standard": 2, "good": None},
    )
    assert_cases_in_both_ansi_modes(
        spark, lambda label: classes.one_hot_label(label, CLASSES), {"Poor": [0, 1, 0]}
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text('ab", \\é', min_size=1, max_size=14), min_size=50, max_size=50))
def test_split_fields_matches_stdlib_csv_reader(spark, lines):
    fields = evaluate_column_function(
        spark,
        lambda col: transform(csv_fields.split_fields(col), csv_fields.unquote),
        lines,
    )
    assert fields == [next(csv.reader([line])) for line in lines]


def test_split_fields_handles_very_long_quoted_field(spark):
    value = 'a"b,' * 100_000
    line = 'x,"' + value.replace('"', '""') + '",y'
    fields = evaluate_column_function(
        spark,
        lambda col: transform(csv_fields.split_fields(col), csv_fields.unquote),
        [line],
    )
    assert fields == [["x", value, "y"]]
