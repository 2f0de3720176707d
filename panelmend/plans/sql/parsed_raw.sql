-- The rows of `raw` with every field read on its own. Counts keep their fractions.
WITH without_underscores AS (
    SELECT * REPLACE (
        replace(age, '_', '') AS age,
        replace(annual_income, '_', '') AS annual_income,
        replace(num_of_loan, '_', '') AS num_of_loan,
        replace(num_of_delayed_payment, '_', '') AS num_of_delayed_payment,
        replace(outstanding_debt, '_', '') AS outstanding_debt,
        replace(amount_invested_monthly, '_', '') AS amount_invested_monthly
    )
    FROM raw
), masked AS (
    SELECT * REPLACE (
        if(regexp_full_match(trim(age, ' '), '[-+]?[0-9]+'), age, NULL) AS age,
        if(regexp_full_match(monthly_balance, '[-+]?([0-9]*\.)?[0-9]+'), monthly_balance, NULL) AS monthly_balance,
        nullif(occupation, '_______') AS occupation,
        nullif(credit_mix, '_') AS credit_mix,
        if(payment_of_min_amount IN ('Yes', 'No'), payment_of_min_amount, NULL) AS payment_of_min_amount,
        if(regexp_full_match(payment_behaviour, '[A-Za-z_]+'), payment_behaviour, NULL) AS payment_behaviour,
        TRY_CAST(
            12 * TRY_CAST(regexp_extract(credit_history_age, '(\d+) Years and (\d+) Months', 1) AS BIGINT)::HUGEINT
            + TRY_CAST(regexp_extract(credit_history_age, '(\d+) Years and (\d+) Months', 2) AS BIGINT)
            AS BIGINT
        ) AS credit_history_age
    )
    FROM without_underscores
), numbers AS (
    SELECT *, list_transform(
        [age, annual_income, monthly_inhand_salary, num_bank_accounts, num_credit_card, interest_rate, num_of_loan,
         delay_from_due_date, num_of_delayed_payment, changed_credit_limit, num_credit_inquiries, outstanding_debt,
         credit_utilization_ratio, total_emi_per_month, amount_invested_monthly, monthly_balance],
        lambda cell: CASE
            WHEN regexp_full_match(trim(cell, ' '), '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
                AND isfinite(TRY_CAST(cell AS DOUBLE))
            THEN TRY_CAST(cell AS DOUBLE)
        END
    ) AS number
    FROM masked
)
SELECT * EXCLUDE (number) REPLACE (
    if(number[1] BETWEEN 1 AND 100, number[1], NULL) AS age,
    number[2] AS annual_income,
    number[3] AS monthly_inhand_salary,
    if(number[4] >= 0, number[4], NULL) AS num_bank_accounts,
    number[5] AS num_credit_card,
    number[6] AS interest_rate,
    number[7] AS num_of_loan,
    number[8] AS delay_from_due_date,
    number[9] AS num_of_delayed_payment,
    number[10] AS changed_credit_limit,
    number[11] AS num_credit_inquiries,
    number[12] AS outstanding_debt,
    number[13] AS credit_utilization_ratio,
    number[14] AS total_emi_per_month,
    number[15] AS amount_invested_monthly,
    number[16] AS monthly_balance
)
FROM numbers
