"""Test reports against hand-computed results on small tables. All rows are synthetic."""

from datetime import datetime
from math import inf, nan

import pytest

from panelmend.plans import (
    cleaning,
    event_series,
    field_repairs,
    model_input,
    quality_reports,
    scorecards,
)
from tests import made_up
from tests.helpers import assert_same_rows

# The MADs are 2, 2, 0 and 0, so the outliers in "spiky" use the fallback scale of 2 and score +6 and -2.
CARD_COUNTS_BY_CUSTOMER = {
    "b": [1, 3, 5],
    "a": [10, 12, 14],
    "spiky": [5, 5, 5, 17, 1],
    "flat": [4, 4],
    "blank": ["_"],
    None: [0, 99],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on records built from the given fields and rows, with row_no starting at 1."""

    def run_job(job, fields, *rows, **other_tables):
        records = [
            {"row_no": n, **dict(zip(fields.split(), row, strict=True))}
            for n, row in enumerate(rows, start=1)
        ]
        return job(
            spark,
            made_up.write_tables(tmp_path, credit_records=records, **other_tables),
        )

    return run_job


def make_card_rows():
    return [
        (customer, str(value))
        for customer, values in CARD_COUNTS_BY_CUSTOMER.items()
        for value in values
    ]


def scores(*rows):
    columns = (
        "score_no",
        "row_no",
        "scorer",
        "scored_at",
        "p_good",
        "p_poor",
        "p_standard",
    )
    score_rows = [
        (n, row_no, scorer, day and datetime(2025, 9, day), *probs)
        for n, (row_no, scorer, day, *probs) in enumerate(rows)
    ]
    return [dict(zip(columns, row, strict=True)) for row in score_rows]


def test_loan_lists_are_right_aligned_to_longest_list(run):
    loans_df = run(
        field_repairs.explode_loan_lists,
        "type_of_loan",
        ["Car, , and dental"],
        [None],
        ["No Loan"],
    )
    assert_same_rows(
        loans_df,
        [
            (1, 3, "Car", 1, 3),
            (1, 2, "", 2, 3),
            (1, 1, "ental", 3, 3),
            (3, 1, "No Loan", 3, 3),
        ],
    )


def test_salaries_are_filled_in_calendar_order_and_record_source_row(run):
    rows = [
        ("A", "MARCH", None),
        ("A", "Jan", "x"),
        ("A", "january", None),
        ("A", "February", " 2e1 "),
    ]
    rows += [("A", "March", "30"), ("B", "May", None), (None, "May", "5")]
    filled_df = run(
        field_repairs.fill_in_calendar_order,
        "customer_id month_name monthly_inhand_salary",
        *rows
    )
    expected = [
        (1, "A", 3, 20.0, 4),
        (2, "A", None, 30.0, 5),
        (3, "A", 1, 20.0, 4),
        (4, "A", 2, 20.0, 4),
    ]
    assert_same_rows(
        filled_df,
        [
            *expected,
            (5, "A", 3, 30.0, 5),
            (6, "B", 5, None, None),
            (7, None, 5, None, None),
        ],
    )


def test_late_row_is_cleaned_in_calendar_order(run):
    rows = [
        ("A", "January", "Clerk", "1 Years and 0 Months"),
        ("A", "March", "Nurse", None),
        ("A", "?", None, None),
    ]
    fields = "customer_id month_name occupation credit_history_age"
    cleaned_df = run(
        cleaning.clean_in_calendar_order,
        fields,
        *rows,
        ("A", "February", "_______", "9 Years and 9 Months")
    )
    expected = [(1, "Clerk", 12), (4, "Clerk", 13), (2, "Nurse", 14), (3, "Nurse", 15)]
    assert_same_rows(
        cleaned_df.select("row_no", "occupation", "credit_history_age"), expected
    )


def test_event_values_are_masked_and_filled_in_time_order(run):
    # The median is 11 and the MAD is 1, so 13 is exactly at the threshold. The event with a null timestamp sorts last.
    series = [
        (1, nan),
        (2, 10.0),
        (3, 100.0),
        (4, 11.0),
        (4, 10.0),
        (5, 13.0),
        (None, inf),
    ]
    events = [
        {
            "event_id": event_id,
            "ts": day and datetime(2025, 9, day),
            "user_id": 1,
            "value": value,
        }
        for event_id, (day, value) in enumerate(series)
    ]
    repaired_df = run(
        event_series.repair_event_values,
        "",
        events=[*reversed(events), {"event_id": 9, "value": 1.0}],
    )
    statuses = ["missing", "kept", "outlier", "kept", "kept", "kept", "missing"]
    expected = zip(
        range(7), [1] * 7, statuses, [10.0, 10.0, 10.0, 11.0, 10.0, 13.0, 13.0]
    )
    assert_same_rows(repaired_df, [*expected, (9, None, "no_user", None)])


def test_customer_modes_include_ties_and_exclude_placeholders(run):
    rows = [
        ("A", "clerk", "NM"),
        ("A", "Nurse", "NM"),
        ("A", "clerk", "No"),
        ("A", "Nurse", None),
    ]
    rows += [("A", "_______", None)] * 3 + [("A", "Cook", "yes"), (None, "Cook", "Yes")]
    modes_df = run(
        quality_reports.customer_modes,
        "customer_id occupation payment_of_min_amount",
        *rows
    )
    occupation_modes = [
        ("A", "occupation", "Nurse", 2, 2, True),
        ("A", "occupation", "clerk", 2, 2, False),
    ]
    assert_same_rows(
        modes_df, [*occupation_modes, ("A", "payment_of_min_amount", "No", 1, 1, True)]
    )


def test_quality_profile_distinguishes_missing_from_invalid_values(run):
    rows = [
        ("28_", "Good"),
        ("28", "good"),
        ("100", "_"),
        ("101", None),
        ("x", None),
        (None, "Good"),
    ]
    profile_df = run(quality_reports.raw_quality_profile, "age credit_mix", *rows)
    expected = [
        ("age", 1, 2, 3, 2, 28.0, 100.0),
        ("credit_mix", 2, 1, 3, 2, None, None),
    ]
    expected += [("id", 6, 0, 0, 0, None, None)]
    assert_same_rows(
        profile_df.filter("field IN ('age', 'credit_mix', 'id')"), expected
    )


def test_completeness_counts_late_duplicate_and_unparseable_months(run):
    complete_rows = [
        ("A", month)
        for month in "January February March April May June July August".split()
    ]
    irregular_rows = [
        ("B", month)
        for month in [
            "march",
            "January",
            "March",
            "September",
            None,
            "February",
            "May ",
        ]
    ]
    report_df = run(
        quality_reports.panel_completeness,
        "customer_id month_name",
        *complete_rows,
        *irregular_rows,
        (None, "May")
    )
    assert_same_rows(
        report_df,
        [("A", 8, 0, 8, 0, 0, "", True), ("B", 7, 3, 3, 1, 2, "4,5,6,7,8", False)],
    )


def test_field_is_unrepairable_only_when_customer_has_no_valid_value(run):
    rows = [
        ("A", "500"),
        ("A", None),
        ("A", "x"),
        ("a", "500"),
        ("a", "30"),
        (None, None),
    ]
    report_rows = run(
        quality_reports.unrepairable_customers, "customer_id age", *rows
    ).collect()
    assert [row for row in report_rows if row.field == "age"] == [("A", "age", 3, 2)]
    assert len(report_rows) == 31 and ("a", "credit_mix", 2, 0) in report_rows


def test_change_log_includes_repairs_and_excludes_parse_only_changes(run):
    rows = [
        ("A", "28_", "3", "Good", "0"),
        ("A", "-5", "3.0", "_", "0"),
        ("A", "28", "900", "Good", "0"),
    ]
    fields = "customer_id age interest_rate credit_mix num_of_loan"
    changes_df = run(
        quality_reports.repair_change_log, fields, *rows, (None, "40", None, None, None)
    )
    expected = [
        (2, "age", "filled", "-5", 28.0, None),
        (2, "credit_mix", "filled", "_", None, "Good"),
        (3, "interest_rate", "replaced", "900", 3.0, None),
        (4, "age", "blanked", "40", None, None),
    ]
    assert_same_rows(changes_df, expected)


def test_customer_profile_uses_latest_values_median_and_first_tied_label(run):
    rows = [
        ("A", "30", "X, Y", "1 Years and 0 Months", "10", "Standard"),
        ("A", "31", None, None, "20", "Poor"),
    ]
    rows += [
        ("A", None, "X", None, None, "good"),
        ("B", None, None, None, None, None),
        (None, "9", *[None] * 4),
    ]
    fields = (
        "customer_id age type_of_loan credit_history_age monthly_balance credit_score"
    )
    expected = [
        ("A", 3, 31, None, None, 1, 14, 15.0, "Poor"),
        ("B", 1, None, None, None, 0, None, None, None),
    ]
    assert_same_rows(run(quality_reports.customer_profiles, fields, *rows), expected)


def test_label_distribution_is_grouped_by_cleaned_category(run):
    rows = [("A", "Bad", "Standard"), ("A", "_", "Poor"), ("A", "Bad", "poor")]
    rows += [("B", None, None), ("C", "Unknown", "?")]
    distribution_df = run(
        model_input.label_mix_by_category, "customer_id credit_mix credit_score", *rows
    )
    expected = [("Bad", 0, 1, 1, 1, "Poor", 0.5), ("Unknown", 0, 0, 0, 2, None, None)]
    assert_same_rows(
        distribution_df.filter("feature = 'credit_mix'").drop("feature"), expected
    )


def test_latest_valid_score_is_joined_to_its_record(run):
    score_rows = scores(
        (1, "scorecard_a", 5, 1.0, 0.0, 0.0),
        (1, "scorecard_a", 5, 0.1, 0.4, 0.4),
        (1, "scorecard_a", None, 0.0, 0.0, 1.0),
        (1, "scorecard_a", 9, 55.0, 0.0, 0.0),
        (9, "scorecard_b", None, 0.0, 0.0, 1.0),
        (None, "scorecard_b", 1, 1.0, 0.0, 0.0),
    )
    rows = [("x", "Good"), ("y", None)]
    aligned_df = run(
        scorecards.align_scores_with_records,
        "id credit_score",
        *rows,
        outside_scores=score_rows
    )
    expected = [
        (1, "both", "x", "Good", 4, "Poor", None),
        (2, "records", "y", None, 0, None, None),
    ]
    assert_same_rows(
        aligned_df, [*expected, (9, "scores", None, None, 1, None, "Standard")]
    )


def test_metrics_are_grouped_by_repaired_occupation(run):
    rows = [
        ("A", "Clerk", None),
        ("A", "_______", "Good"),
        ("A", None, "Poor"),
        ("B", None, "Good"),
    ]
    score_rows = scores(
        *((row_no, "s", 1, 1.0, 0.0, 0.0) for row_no in (1, 2, 2, 3, 4, 5))
    )
    fields = "customer_id occupation credit_score"
    metrics_df = run(
        scorecards.metrics_by_occupation,
        fields,
        *rows,
        ("C", "Unknown", "Good"),
        outside_scores=score_rows
    )
    # In the Clerk group, F1 is 0.8 for Good and 0 for Poor, and two of the nine probabilities have an error of 1.
    assert_same_rows(
        metrics_df,
        [
            ("s", "Clerk", 3, 2 / 3, 0.4, (2 / 9) ** 0.5),
            ("s", "Unknown", 2, 1.0, 1.0, 0.0),
        ],
    )
