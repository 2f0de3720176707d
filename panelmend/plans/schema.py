"""Raw and cleaned schemas for monthly credit records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Maps each raw field to its header in the input CSV files. All raw fields are strings.
RAW_HEADERS = {
    "id": "ID",
    "customer_id": "Customer_ID",
    "month_name": "Month",
    "full_name": "Name",
    "age": "Age",
    "ssn": "SSN",
    "occupation": "Occupation",
    "annual_income": "Annual_Income",
    "monthly_inhand_salary": "Monthly_Inhand_Salary",
    "num_bank_accounts": "Num_Bank_Accounts",
    "num_credit_card": "Num_Credit_Card",
    "interest_rate": "Interest_Rate",
    "num_of_loan": "Num_of_Loan",
    "type_of_loan": "Type_of_Loan",
    "delay_from_due_date": "Delay_from_due_date",
    "num_of_delayed_payment": "Num_of_Delayed_Payment",
    "changed_credit_limit": "Changed_Credit_Limit",
    "num_credit_inquiries": "Num_Credit_Inquiries",
    "credit_mix": "Credit_Mix",
    "outstanding_debt": "Outstanding_Debt",
    "credit_utilization_ratio": "Credit_Utilization_Ratio",
    "credit_history_age": "Credit_History_Age",
    "payment_of_min_amount": "Payment_of_Min_Amount",
    "total_emi_per_month": "Total_EMI_per_month",
    "amount_invested_monthly": "Amount_invested_monthly",
    "payment_behaviour": "Payment_Behaviour",
    "monthly_balance": "Monthly_Balance",
    "credit_score": "Credit_Score",
}
RAW_FIELDS = tuple(RAW_HEADERS)

CUSTOMER = "customer_id"
LABEL = "credit_score"
CLASSES = ("Good", "Poor", "Standard")
MONTHS_PER_CUSTOMER = 8

DROPPED_FIELDS = ("month_name", "full_name", "ssn")
PARSED_FIELDS = tuple(field for field in RAW_FIELDS if field not in DROPPED_FIELDS)

# The columns that replace the loan list, each mapped to its 1-based position from the end of that list.
LOAN_SLOTS = {f"last_loan_{slot}": slot for slot in range(1, 10)}

CLEANED_FIELDS = (
    *(field for field in PARSED_FIELDS if field not in ("type_of_loan", LABEL)),
    *reversed(LOAN_SLOTS),
    LABEL,
)
CLEANED_HEADERS = {
    field: field.title() if field in LOAN_SLOTS else RAW_HEADERS[field]
    for field in CLEANED_FIELDS
}
PREDICTION_HEADERS = {"id": RAW_HEADERS["id"], "predicted": RAW_HEADERS[LABEL]}

# Cleaned fields used as model features. Categorical features are always included; continuous ones are optional.
TEXT_FEATURES = (
    "occupation",
    "credit_mix",
    "payment_of_min_amount",
    "payment_behaviour",
)
CATEGORICAL_FEATURES = (*TEXT_FEATURES, *LOAN_SLOTS)
RAW_FEATURES = (*TEXT_FEATURES, "type_of_loan")
CONTINUOUS_FEATURES = (
    "num_credit_card",
    "credit_utilization_ratio",
    "credit_history_age",
    "outstanding_debt",
    "num_of_loan",
    "num_of_delayed_payment",
    "delay_from_due_date",
)

PROBABILITY_COLUMNS = tuple(f"p_{name.lower()}" for name in CLASSES)


def validate_raw_records(
    records: DataFrame, fields: Sequence[str] = PARSED_FIELDS
) -> None:
    """Raise ValueError if the records have already been cleaned or are missing any of the required `fields`."""
    columns = set(records.columns)
    if columns.issuperset(LOAN_SLOTS):
        raise ValueError(
            "These records have already been cleaned; cleaning needs the raw table"
        )
    if missing := [field for field in fields if field not in columns]:
        raise ValueError(f"Raw credit records lack these fields: {', '.join(missing)}")
