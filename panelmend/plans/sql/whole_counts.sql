-- The rows of `fractional` with their counts cut toward zero.
SELECT * REPLACE (
    TRY_CAST(trunc(age) AS BIGINT) AS age,
    TRY_CAST(trunc(num_bank_accounts) AS BIGINT) AS num_bank_accounts,
    TRY_CAST(trunc(num_credit_card) AS BIGINT) AS num_credit_card,
    TRY_CAST(trunc(num_of_loan) AS BIGINT) AS num_of_loan,
    TRY_CAST(trunc(delay_from_due_date) AS BIGINT) AS delay_from_due_date,
    TRY_CAST(trunc(num_of_delayed_payment) AS BIGINT) AS num_of_delayed_payment,
    TRY_CAST(trunc(num_credit_inquiries) AS BIGINT) AS num_credit_inquiries
)
FROM fractional
