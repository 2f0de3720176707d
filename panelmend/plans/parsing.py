"""Row-level parsing and validation of raw credit record fields, applied before any repair."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from panelmend.functions.lists import entry_from_end, split_list_entries
from panelmend.functions.numbers import (
    INTEGER_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    mask_range,
    parse_noisy_number,
    parse_number,
    truncate,
)
from panelmend.functions.text import (
    MONTH_NAMES,
    duration_to_months,
    mask_pattern,
    mask_placeholders,
    mask_unlisted,
    month_number,
)
from panelmend.plans import inputs
from panelmend.plans.schema import LOAN_SLOTS, PARSED_FIELDS

# Parser for each field, including its valid range or placeholder values. Unlisted fields remain plain strings.
_PARSERS = {
    "age": lambda text: mask_range(parse_noisy_number(text, INTEGER_PATTERN), 1, 100),
    "occupation": lambda text: mask_placeholders(text, ["_______"]),
    "annual_income": parse_noisy_number,
    "monthly_inhand_salary": parse_number,
    "num_bank_accounts": lambda text: mask_range(parse_number(text), lowest=0),
    "num_credit_card": parse_number,
    "interest_rate": parse_number,
    "num_of_loan": parse_noisy_number,
    "delay_from_due_date": parse_number,
    "num_of_delayed_payment": parse_noisy_number,
    "changed_credit_limit": parse_number,
    "num_credit_inquiries": parse_number,
    "credit_mix": lambda text: mask_placeholders(text, ["_"]),
    "outstanding_debt": parse_noisy_number,
    "credit_utilization_ratio": parse_number,
    "credit_history_age": duration_to_months,
    "payment_of_min_amount": lambda text: mask_unlisted(text, ["Yes", "No"]),
    "total_emi_per_month": parse_number,
    "amount_invested_monthly": parse_noisy_number,
    "payment_behaviour": lambda text: mask_pattern(text, "[A-Za-z_]+"),
    "monthly_balance": lambda text: parse_number(text, PLAIN_DECIMAL_PATTERN),
}
_NO_LOAN = "No Loan"

# These fields remain doubles while statistics are computed, and are truncated to integers at the end.
COUNT_FIELDS = (
    "age",
    "num_bank_accounts",
    "num_credit_card",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "num_credit_inquiries",
)


@cache
def parsed(field: str) -> Column:
    """Parse a raw field or loan slot, returning null if it is invalid. Count fields are not truncated."""
    if field in LOAN_SLOTS:
        return nullif(entry_from_end(loan_entries(), LOAN_SLOTS[field]), lit(_NO_LOAN))
    return _PARSERS[field](col(field)) if field in _PARSERS else col(field)


@cache
def typed(field: str) -> Column:
    """Parse a raw field and cast it to its final type, returning null if it is invalid."""
    return truncate(parsed(field)) if field in COUNT_FIELDS else parsed(field)


def parsed_columns(fields: Iterable[str]) -> list[Column]:
    return [parsed(field).alias(field) for field in fields]


def typed_columns(fields: Iterable[str]) -> list[Column]:
    return [typed(field).alias(field) for field in fields]


def loan_entries() -> Column:
    return split_list_entries(col("type_of_loan"))


def calendar_order() -> list[Column]:
    """Return sort keys for one year of records: month (unparseable months last), then input row order."""
    return [
        coalesce(month_number(col("month_name")), lit(len(MONTH_NAMES) + 1)),
        col("row_no"),
    ]


def parse_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw records into typed columns, dropping personal fields. Placeholders and invalid values become null."""
    return inputs.credit_records(spark, data_dir).select(
        "row_no", *typed_columns(PARSED_FIELDS)
    )
