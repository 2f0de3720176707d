"""Jobs that repair individual fields. Each matches the full cleaning pipeline but reads only the columns it needs.

Rows are grouped into customers by an exact match on customer_id, and ordered by row_no.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, posexplode, when

from panelmend.functions.lists import strip_conjunction
from panelmend.functions.text import month_number
from panelmend.operators.panel import Panel
from panelmend.operators.repair import RepairRule, repair
from panelmend.plans import inputs
from panelmend.plans.cleaning import INCOME, REPAIR_RULES, SALARY, clean
from panelmend.plans.parsing import calendar_order, loan_entries, parsed
from panelmend.plans.schema import CUSTOMER, LOAN_SLOTS


def repair_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out invalid ages and high outliers, then fill them from the customer's neighbouring rows."""
    return _load_and_clean_fields(spark, data_dir, "age")


def repair_occupation_and_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholder occupations and credit mixes with the customer's neighbouring values."""
    return _load_and_clean_fields(spark, data_dir, "occupation", "credit_mix")


def reconcile_income_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile annual income and monthly salary for each customer."""
    return _load_and_clean_fields(spark, data_dir, INCOME, SALARY)


def repair_account_and_card_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out account and card counts far above or below the customer's median, then forward-fill and backfill."""
    return _load_and_clean_fields(
        spark, data_dir, "num_bank_accounts", "num_credit_card"
    )


def repair_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove interest rate spikes by replacing every rate with the customer's median."""
    return _load_and_clean_fields(spark, data_dir, "interest_rate")


def repair_delayed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing delayed payment counts with the customer's mode, or the median of tied modes."""
    return _load_and_clean_fields(spark, data_dir, "num_of_delayed_payment")


def repair_credit_limit_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing credit limit changes with the mean of the customer's modes."""
    return _load_and_clean_fields(spark, data_dir, "changed_credit_limit")


def repair_credit_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backfill, missing credit inquiry counts for each customer."""
    return _load_and_clean_fields(spark, data_dir, "num_credit_inquiries")


def rebuild_credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the credit history text into months, and rebuild it as a counter that increments by one per row."""
    return _load_and_clean_fields(spark, data_dir, "credit_history_age")


def repair_min_payment_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unknown minimum-payment flags with the customer's mode (Yes or No). Ties resolve to No."""
    return _load_and_clean_fields(spark, data_dir, "payment_of_min_amount")


def repair_investment_and_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or malformed monthly investments and balances with the customer's median."""
    return _load_and_clean_fields(
        spark, data_dir, "amount_invested_monthly", "monthly_balance"
    )


def repair_payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace payment behaviour with the customer's mode. If several modes tie, only fill the missing values."""
    return _load_and_clean_fields(spark, data_dir, "payment_behaviour")


def expand_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount each record's loans and split the last nine into slot columns, filled from the customer's other rows."""
    return _load_and_clean_fields(spark, data_dir, "num_of_loan", *reversed(LOAN_SLOTS))


def mask_emi_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out monthly instalment (EMI) totals extremely far above the customer's median, and flag them as `masked`."""
    field = "total_emi_per_month"
    columns = [
        "row_no",
        parsed(field).alias(field),
        parsed(field).isNotNull().alias("had_value"),
    ]
    panel = Panel.of(
        inputs.credit_records(spark, data_dir),
        [CUSTOMER],
        ["row_no"],
        columns,
        ordered=False,
    )
    is_masked = col("had_value") & col(field).isNull()
    return (
        repair(panel, {field: REPAIR_RULES[field]})
        .rows()
        .select("row_no", CUSTOMER, field, is_masked.alias("masked"))
    )


def explode_loan_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode loan lists to one row per loan, right-aligned to the table's longest list, with no nine-slot limit."""
    loan_lists_df = inputs.credit_records(spark, data_dir).select(
        "row_no", loan_entries().alias("entries")
    )
    length = array_size("entries")
    loans_df = loan_lists_df.select(
        "row_no",
        length.alias("length"),
        "entries",
        loan_lists_df.agg(F.max(length)).scalar().alias("width"),
    )
    slot = col("length") - col("index")
    return loans_df.select("*", posexplode("entries").alias("index", "entry")).select(
        "row_no",
        slot.alias("slot"),
        strip_conjunction(col("entry")).alias("loan_type"),
        (col("width") - slot + 1).alias("padded_position"),
        "width",
    )


def fill_in_calendar_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing salaries in calendar order instead of arrival order, and record the source row of each value."""
    month_no = month_number(col("month_name"))
    source_row_no = when(parsed(SALARY).isNotNull(), col("row_no"))
    columns = [
        "row_no",
        month_no.alias("month_no"),
        parsed(SALARY).alias(SALARY),
        source_row_no.alias("source_row_no"),
    ]
    panel = Panel.of(
        inputs.credit_records(spark, data_dir), [CUSTOMER], calendar_order(), columns
    )
    filled_panel = repair(
        panel,
        dict.fromkeys([SALARY, "source_row_no"], RepairRule(fill_from_neighbours=True)),
    )
    return filled_panel.rows().select(
        "row_no", CUSTOMER, "month_no", SALARY, "source_row_no"
    )


def _load_and_clean_fields(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return clean(inputs.credit_records(spark, data_dir), [CUSTOMER, *fields])
