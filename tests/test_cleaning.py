"""Tests for the credit cleaning pipeline, using synthetic customers with hand-computed expected rows."""

import logging
import statistics
from itertools import product

import pytest

from panelmend.operators.outliers import MadRule
from panelmend.operators.repair import RepairRule
from panelmend.plans import inputs
from panelmend.plans.cleaning import (
    INCOME,
    REPAIR_RULES,
    SALARY,
    clean,
    clean_credit_records,
    mask_unused_fields,
)
from panelmend.sources.store import Store
from tests import made_up
from tests.helpers import assert_same_rows, get_physical_plan

_ = None

RAW = {
    "age": ["-500", "28_", "28", "99", "28"],
    "occupation": ["_______", "Cook", _, "Clerk", "_______"],
    "annual_income": ["12000_", "99", "12000.0", "13200", "9000000"],
    "monthly_inhand_salary": ["1000", _, "1000.00", "1100", "7"],
    "num_bank_accounts": ["-1", "3", "4", "5", "1500"],
    "num_credit_card": ["2", "2", "900", "2", "1"],
    "interest_rate": ["3", "4", "4000", "3", "n/a"],
    "num_of_loan": ["-100", "2", "2", "2", "2"],
    "type_of_loan": [_, "Car Loan, and Home Loan", "No Loan", "dental loan", _],
    "num_of_delayed_payment": ["-2", "-1_", _, _, _],
    "changed_credit_limit": ["1", "2", "9", "_", "4.5_"],
    "num_credit_inquiries": [_, "1.0", _, "5.5", _],
    "credit_history_age": ["1 Years and 8 Months", "NA", "0 Years and 5 Months", _, _],
    "payment_of_min_amount": ["Yes", "No", "NM", "yes", _],
    "total_emi_per_month": ["10", "11", "12", "13", "80000"],
    "amount_invested_monthly": ["__9999__", "1", "2", _, "4"],
    "payment_behaviour": [_, "b", "a", "!@9", _],
    "monthly_balance": [".75", "+48", "310.", "2.5e2", "1"],
}
CLEANED = {
    "age": [28] * 5,
    "occupation": ["Cook", "Cook", "Cook", "Clerk", "Clerk"],
    "annual_income": [12000, 12000, 12000, 13200, 13200],
    "monthly_inhand_salary": [1000, 1000, 1000, 1100, 1100],
    "num_bank_accounts": [3, 3, 4, 5, 5],
    "num_credit_card": [2] * 5,
    "interest_rate": [3.5] * 5,
    "num_of_loan": [0, 2, 1, 1, 0],
    "last_loan_1": ["Home Loan", "Home Loan", "Home Loan", "ental loan", "ental loan"],
    "last_loan_2": ["Car Loan"] * 5,
    "last_loan_3": [_] * 5,
    "num_of_delayed_payment": [-2, -1, -1, -1, -1],
    "changed_credit_limit": [1, 2, 9, 4, 4],
    "num_credit_inquiries": [1, 1, 1, 5, 5],
    "credit_history_age": [3, 4, 5, 6, 7],
    "payment_of_min_amount": ["Yes", "No", "No", "No", "No"],
    "total_emi_per_month": [10, 11, 12, 13, _],
    "amount_invested_monthly": [9999, 1, 2, 3, 4],
    "payment_behaviour": ["b", "b", "a", "a", "a"],
    "monthly_balance": [0.75, 48, 1, 1, 1],
}


@pytest.fixture
def one_customer(spark, tmp_path):
    rows = [
        {"row_no": n, "customer_id": "C", **dict(zip(RAW, cells))}
        for n, cells in enumerate(zip(*RAW.values()))
    ]
    return inputs.credit_records(
        spark, made_up.write_tables(tmp_path, credit_records=rows[::-1])
    )


def test_cleans_each_field_for_single_customer(one_customer):
    cleaned_rows = clean(one_customer).orderBy("row_no").collect()
    assert {field: [row[field] for row in cleaned_rows] for field in CLEANED} == CLEANED


def test_custom_repair_rule_overrides_default(one_customer):
    lenient_rules = REPAIR_RULES | {
        "num_bank_accounts": RepairRule(MadRule(2_000), fill_from_neighbours=True)
    }
    cleaned_df = clean(one_customer, ["num_bank_accounts", "age"], rules=lenient_rules)
    assert_same_rows(cleaned_df, zip(range(5), [3, 3, 4, 5, 1500], CLEANED["age"]))


def reference_fill_from_neighbours(values):
    def get_fill_value(position):
        return next(
            (
                value
                for value in [*values[position::-1], *values[position:]]
                if value is not None
            ),
            None,
        )

    return [get_fill_value(position) for position in range(len(values))]


def reference_reconcile_income(pairs):
    def get_modal_income(salary):
        incomes = [
            income
            for income, other_salary in pairs
            if other_salary == salary and None not in (income, salary)
        ]
        return min(statistics.multimode(incomes), default=None)

    modal_pairs = [(get_modal_income(salary), salary) for _, salary in pairs]
    median = statistics.median(
        [income for income, _ in modal_pairs if income is not None] or [1]
    )
    masked_pairs = [
        (
            (None, None)
            if income and (income - median) / median > 500
            else (income, salary)
        )
        for income, salary in modal_pairs
    ]
    incomes = reference_fill_from_neighbours([income for income, _ in masked_pairs])
    for position, income in enumerate(incomes):
        matching_salaries = [
            salary if income and other_income == income else None
            for other_income, (_, salary) in zip(incomes, masked_pairs)
        ]
        yield income, reference_fill_from_neighbours(matching_salaries)[position]


def test_income_reconciliation_matches_reference_for_all_short_histories(
    spark, tmp_path
):
    rows, expected = [], []
    for customer, pairs in enumerate(
        product(product([None, 1, 2, 9_000], [None, 10, 20]), repeat=4)
    ):
        for (income, salary), result in zip(pairs, reference_reconcile_income(pairs)):
            cells = {INCOME: income and str(income), SALARY: salary and str(salary)}
            expected.append((len(rows), *(value and float(value) for value in result)))
            rows.append({"row_no": len(rows), "customer_id": str(customer), **cells})
    records_df = inputs.credit_records(
        spark, made_up.write_tables(tmp_path, credit_records=rows)
    )
    assert clean(records_df, [INCOME, SALARY]).orderBy("row_no").collect() == expected


def test_result_is_independent_of_input_partitioning(spark, small_tables):
    records_df = inputs.credit_records(spark, small_tables)
    assert sorted(clean(records_df).collect()) == sorted(
        clean(records_df.repartition(7, "monthly_balance")).collect()
    )


def test_plan_has_single_shuffle_and_no_python_udfs(spark, medium_tables):
    plan = get_physical_plan(clean(inputs.credit_records(spark, medium_tables)))
    assert plan.count("Exchange") == 1
    assert not any(
        fragment in plan
        for fragment in ("Python", "Join", "SinglePartition", "full_name", "ssn")
    )


def test_cleaning_single_field_prunes_unused_columns(spark, small_tables):
    plan = get_physical_plan(clean(inputs.credit_records(spark, small_tables), ["age"]))
    assert "ReadSchema: struct<row_no:bigint,customer_id:string,age:string>" in plan


@pytest.mark.parametrize(
    "field", ["annual_income", "monthly_inhand_salary", "num_of_loan", "last_loan_2"]
)
def test_cleaned_field_depends_only_on_its_source_columns(spark, hostile_tables, field):
    records_df = inputs.credit_records(spark, hostile_tables)
    assert_same_rows(
        clean(mask_unused_fields(records_df, [field]), [field]),
        clean(records_df, [field]),
    )


def test_job_writes_table_logs_row_count_and_rejects_cleaned_input(
    spark, small_tables, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "panelmend"):
        cleaned_df = clean_credit_records(spark, small_tables, tmp_path)
    assert_same_rows(Store(spark, tmp_path).read("cleaned"), cleaned_df)
    assert (
        f"{inputs.credit_records(spark, small_tables).count()} rows after cleaning"
        in caplog.messages
    )
    with pytest.raises(ValueError, match="already been cleaned"):
        clean(cleaned_df)


def test_error_lists_missing_fields(spark, small_tables):
    with pytest.raises(ValueError, match="lack these fields: age, occupation$"):
        clean(
            inputs.credit_records(spark, small_tables).drop("occupation", "ssn", "age")
        )
