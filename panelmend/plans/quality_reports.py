"""Data quality reports on the raw records and on the results of cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from panelmend.functions.text import mask_unlisted, month_number
from panelmend.operators.folds import MAX_VALUE
from panelmend.operators.panel import Panel
from panelmend.operators.profiling import (
    approximate_profile,
    entity_modes,
    quality_profile,
)
from panelmend.operators.skew import ensure_parallelism
from panelmend.operators.statistics import Stat
from panelmend.plans import inputs
from panelmend.plans.cleaning import REPAIR_RULES, build_cleaned_panel
from panelmend.plans.parsing import parsed_columns, typed, typed_columns
from panelmend.plans.schema import (
    CLASSES,
    CUSTOMER,
    LABEL,
    PARSED_FIELDS,
    TEXT_FEATURES,
)

# A complete panel runs from January to August.
PANEL_MONTHS = 8

IMPUTED_FIELDS = tuple(
    name
    for name in PARSED_FIELDS
    if name in REPAIR_RULES and REPAIR_RULES[name].refills
)
REPAIRABLE_FIELDS = tuple(
    name for name in PARSED_FIELDS if name in (*REPAIR_RULES, "num_of_loan")
)

_PROFILE_ATTRIBUTES = (
    "age",
    "occupation",
    "annual_income",
    "num_of_loan",
    "credit_history_age",
)


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's exact missing, invalid, valid and distinct value counts, and its range."""
    return quality_profile(
        _load_repartitioned_records(spark, data_dir),
        {field: typed(field) for field in PARSED_FIELDS},
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cardinality and quantiles, to size the encoding and choose range limits."""
    typed_df = _load_repartitioned_records(spark, data_dir).select(
        typed_columns(PARSED_FIELDS)
    )
    return approximate_profile(typed_df, {"p01": 0.01, "p50": 0.5, "p99": 0.99})


def customer_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's modes for the four text features, including ties, and flag the smallest."""
    parsed_df = inputs.credit_records(spark, data_dir).select(
        CUSTOMER, *parsed_columns(TEXT_FEATURES)
    )
    return entity_modes(parsed_df, [CUSTOMER], TEXT_FEATURES)


def panel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each customer has one row per panel month, in chronological order, as cleaning assumes."""
    month_no = month_number(col("month_name"))
    month = col("month")
    records = inputs.credit_records(spark, data_dir).filter(col(CUSTOMER).isNotNull())
    panel = Panel.of(
        records,
        [CUSTOMER],
        ["row_no"],
        [when(month_no <= PANEL_MONTHS, month_no).alias("month")],
    )
    customers = panel.with_folds({"latest_month": MAX_VALUE.so_far(month)}).per_entity(
        count("*").alias("n_rows"),
        count(month).alias("n_valid"),
        count_if(month < col("latest_month")).alias("n_late"),
        coalesce(bit_or(expr("shiftleft(1, month)")), lit(0)).alias("month_bits"),
    )
    n_rows = col("n_rows")
    n_valid = col("n_valid")
    n_months = bit_count("month_bits")
    missing_months = F.filter(
        sequence(lit(1), lit(PANEL_MONTHS)), lambda m: bit_get("month_bits", m) == 0
    )
    return customers.select(
        CUSTOMER,
        "n_rows",
        (n_rows - n_valid).alias("n_bad_month"),
        n_months.alias("n_months"),
        (n_valid - n_months).alias("n_repeats"),
        "n_late",
        array_join(missing_months.cast("array<string>"), ",").alias("missing_months"),
        (
            (n_rows == PANEL_MONTHS) & (n_months == PANEL_MONTHS) & (col("n_late") == 0)
        ).alias("is_regular"),
    )


def unrepairable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer and field pairs with no valid value to impute from, so the data can be requested again."""
    records = inputs.credit_records(spark, data_dir).filter(col(CUSTOMER).isNotNull())
    field_counts = (
        struct(
            count(typed(field)).alias("n_valid"), count(field).alias("n_present")
        ).alias(field)
        for field in IMPUTED_FIELDS
    )
    return (
        records.groupBy(CUSTOMER)
        .agg(count("*").alias("n_rows"), *field_counts)
        .unpivot([CUSTOMER, "n_rows"], list(IMPUTED_FIELDS), "field", "cells")
        .filter(col("cells.n_valid") == 0)
        .select(CUSTOMER, "field", "n_rows", col("cells.n_present").alias("n_invalid"))
    )


def repair_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of every value that cleaning imputed, nulled or replaced, excluding parsing-only changes."""
    # Carry the original values through cleaning as extra columns to avoid a self-join.
    originals = [
        struct(*REPAIRABLE_FIELDS).alias("raw"),
        struct(*typed_columns(REPAIRABLE_FIELDS)).alias("old"),
    ]
    cleaned = build_cleaned_panel(
        inputs.credit_records(spark, data_dir), REPAIRABLE_FIELDS, derived=originals
    ).rows()
    string_columns = {name for name, dtype in cleaned.dtypes if dtype == "string"}

    def build_change_entry(field: str) -> Column:
        old, new = f"old.{field}", field
        number, text = ("NULL", new) if field in string_columns else (new, "NULL")
        return expr(f"""CASE WHEN {old} IS DISTINCT FROM {new} THEN struct(
                '{field}' AS field,
                CASE WHEN {old} IS NULL THEN 'filled' WHEN {new} IS NULL THEN 'blanked' ELSE 'replaced' END AS action,
                raw.{field} AS raw_text,
                double({number}) AS new_number,
                string({text}) AS new_text
            ) END""")

    # `array_compact` also keeps this wide expression out of codegen. Replacing it with a filter stalls the job.
    return cleaned.select(
        "row_no",
        inline(array_compact(array(*map(build_change_entry, REPAIRABLE_FIELDS)))),
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleaned panel to one row per customer: latest attributes, median balance and modal label."""
    median_balance = Stat.MEDIAN.of("monthly_balance")
    label_mode = Stat.SMALLEST_MODE.of(LABEL)
    panel = build_cleaned_panel(
        inputs.credit_records(spark, data_dir),
        [*_PROFILE_ATTRIBUTES, "monthly_balance", LABEL],
    )
    panel = panel.with_columns(
        {LABEL: mask_unlisted(col(LABEL), CLASSES)}
    ).with_statistics([median_balance, label_mode])
    customers = panel.per_entity(
        count("*").alias("n_rows"),
        max_by(struct(*_PROFILE_ATTRIBUTES), "row_no").alias("latest"),
        F.max(median_balance.value).alias("median_balance"),
        F.max(label_mode.value).alias("usual_score"),
    )
    return customers.select(
        CUSTOMER, "n_rows", "latest.*", "median_balance", "usual_score"
    )


def _load_repartitioned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(inputs.credit_records(spark, data_dir), "row_no")
