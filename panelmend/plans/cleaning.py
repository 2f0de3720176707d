"""Cleaning rules for monthly credit records, and the jobs that run the full cleaning pipeline."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from panelmend.functions.lists import list_length
from panelmend.functions.numbers import truncate
from panelmend.operators.outliers import FallbackScales, MadRule, RatioRule
from panelmend.operators.panel import Panel
from panelmend.operators.repair import RepairRule, repair
from panelmend.operators.statistics import Stat
from panelmend.plans import inputs
from panelmend.plans.parsing import COUNT_FIELDS, calendar_order, loan_entries, parsed
from panelmend.plans.schema import (
    CLEANED_FIELDS,
    CLEANED_HEADERS,
    CUSTOMER,
    LOAN_SLOTS,
    RAW_FIELDS,
    validate_raw_records,
)
from panelmend.sources.csv_export import export_csv, read_export
from panelmend.sources.storage import PathLike
from panelmend.sources.store import Store

log = logging.getLogger(__name__)

CLEANED = "cleaned"
CLEANED_CSV = "cleaned_csv"

INCOME = "annual_income"
SALARY = "monthly_inhand_salary"

# Per-field rules for repairing values from the customer's other rows, including the outlier thresholds.
REPAIR_RULES = {
    "age": RepairRule(MadRule(80), fill_from_neighbours=True),
    "occupation": RepairRule(fill_from_neighbours=True),
    INCOME: RepairRule(RatioRule(500, also_blank=(SALARY,)), fill_from_neighbours=True),
    SALARY: RepairRule(fill_from_neighbours=True),
    "num_bank_accounts": RepairRule(
        MadRule(2, two_sided=True), fill_from_neighbours=True
    ),
    "num_credit_card": RepairRule(
        MadRule(2, two_sided=True), fill_from_neighbours=True
    ),
    "interest_rate": RepairRule(replace_with=Stat.MEDIAN),
    "num_of_delayed_payment": RepairRule(fill_with=Stat.MEDIAN_OF_MODES),
    "changed_credit_limit": RepairRule(fill_with=Stat.MEAN_OF_MODES),
    "num_credit_inquiries": RepairRule(fill_from_neighbours=True),
    "credit_mix": RepairRule(fill_from_neighbours=True),
    "credit_history_age": RepairRule(counter=True),
    "payment_of_min_amount": RepairRule(fill_with=Stat.SMALLEST_MODE),
    "total_emi_per_month": RepairRule(MadRule(10_000)),
    "amount_invested_monthly": RepairRule(fill_with=Stat.MEDIAN),
    "payment_behaviour": RepairRule(
        replace_with=Stat.ONLY_MODE, fill_from_neighbours=True
    ),
    "monthly_balance": RepairRule(fill_with=Stat.MEDIAN),
    **{slot: RepairRule(fill_from_neighbours=True) for slot in LOAN_SLOTS},
}
MAD_RULES = {
    field: rule.outliers
    for field, rule in REPAIR_RULES.items()
    if isinstance(rule.outliers, MadRule)
}


def build_cleaned_panel(
    raw_df: DataFrame,
    fields: Sequence[str] = CLEANED_FIELDS,
    *,
    order: Sequence[str | Column] = ("row_no",),
    keep: Sequence[str] = ("row_no",),
    data_set: Sequence[str] = (),
    rules: Mapping[str, RepairRule] = REPAIR_RULES,
    fallbacks: FallbackScales | None = None,
    derived: Sequence[Column] = (),
) -> Panel:
    """Return the result of `clean` as a panel grouped by customer, so downstream steps avoid another shuffle.

    `derived` columns are computed from the raw row, and share its parsing with the cleaned fields.
    """
    validate_raw_records(raw_df)
    needs_reconciliation = INCOME in fields or SALARY in fields
    keys = [*data_set, CUSTOMER]
    required_fields = [
        name
        for name in CLEANED_FIELDS
        if name in fields or (needs_reconciliation and name in (INCOME, SALARY))
    ]
    columns = [*(name for name in keep if name not in keys), *derived]
    columns += [
        _initial_value(field).alias(field)
        for field in required_fields
        if field != CUSTOMER
    ]
    active_rules = {field: rules[field] for field in required_fields if field in rules}

    panel = Panel.of(
        raw_df,
        keys,
        order,
        columns,
        ordered=any(rule.follows_order for rule in active_rules.values()),
    )
    if needs_reconciliation:
        panel = panel.with_smallest_mode_within(INCOME, within=SALARY)
    panel = repair(panel, active_rules, data_set, fallbacks)
    if needs_reconciliation:
        # Any row used to fill an income also has a salary, so the nearest salary always matches that income.
        panel = panel.with_columns({SALARY: when(col(INCOME).isNotNull(), col(SALARY))})
    return panel.with_columns(
        {
            field: truncate(col(field))
            for field in required_fields
            if field in COUNT_FIELDS
        }
    )


def clean(
    raw_df: DataFrame,
    fields: Sequence[str] = CLEANED_FIELDS,
    *,
    order: Sequence[str | Column] = ("row_no",),
    keep: Sequence[str] = ("row_no",),
    data_set: Sequence[str] = (),
    rules: Mapping[str, RepairRule] = REPAIR_RULES,
    fallbacks: FallbackScales | None = None,
) -> DataFrame:
    """Repair raw credit records using `rules`, and return the `keep` columns and cleaned `fields` for every input row.

    Only the requested fields are computed. Income and salary are reconciled: each income is first replaced with the
    customer's most frequent income for that salary, and a missing salary is then filled from a row with the same
    repaired income. The loan count is derived from the loan list. Values that cannot be repaired are null.

    `order` is the sort order of a customer's rows. Rows that differ in the `data_set` columns are cleaned as separate
    datasets. `fallbacks` supplies the fallback scales when `raw_df` contains only some of a dataset's customers.
    """
    panel = build_cleaned_panel(
        raw_df,
        fields,
        order=order,
        keep=keep,
        data_set=data_set,
        rules=rules,
        fallbacks=fallbacks,
    )
    return panel.rows().select(*keep, *fields)


def mask_unused_fields(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Null out the raw fields that are not needed to clean `fields`, making the records cheap to shuffle or store."""
    required_fields = {CUSTOMER, *fields}
    if required_fields & {INCOME, SALARY}:
        required_fields |= {INCOME, SALARY}
    if required_fields & {"num_of_loan", *LOAN_SLOTS}:
        required_fields.add("type_of_loan")
    unused_fields = [
        name
        for name in raw_df.columns
        if name in RAW_FIELDS and name not in required_fields
    ]
    return raw_df.withColumns(dict.fromkeys(unused_fields, lit(None).cast("string")))


def clean_credit_records(
    spark: SparkSession, data_dir: str, output_dir: PathLike | None = None
) -> DataFrame:
    """Clean every field, drop the PII columns, and write the result to the `cleaned` table."""
    with Store(spark, output_dir).transaction() as txn:
        cleaned_df = txn.replace(CLEANED, clean(inputs.credit_records(spark, data_dir)))
        txn.notes["cleaned_rows"] = cleaned_df.count()
    log.info("%d rows after cleaning", txn.notes["cleaned_rows"])
    return cleaned_df


def clean_in_calendar_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each customer's rows in month order, so late-arriving rows are filled and counted in the right position."""
    return clean(inputs.credit_records(spark, data_dir), order=calendar_order())


def export_cleaned_csv(
    spark: SparkSession, data_dir: str, output_dir: PathLike | None = None
) -> DataFrame:
    """Export the cleaned records as CSV to `exports/cleaned_csv`, then read the export back and return it."""
    with Store(spark, output_dir).transaction() as txn:
        cleaned_df = clean(inputs.credit_records(spark, data_dir), keep=())
        txn.export(
            CLEANED_CSV, lambda folder: export_csv(cleaned_df, folder, CLEANED_HEADERS)
        )
    log.info("Cleaned records exported to %s", txn.folder(CLEANED_CSV))
    return read_export(cleaned_df, txn.folder(CLEANED_CSV), CLEANED_HEADERS)


def _initial_value(field: str) -> Column:
    if field == "num_of_loan":
        return when(col(CUSTOMER).isNotNull(), list_length(loan_entries()))
    return parsed(field)
