WITH lines AS (
    SELECT *, first_value(fields) OVER (PARTITION BY file_name ORDER BY record_no) AS header
    FROM {{split_file_lines}}
    WHERE file_name IN (SELECT file_name FROM {{validate_credit_files}} WHERE status = 'accepted')
), records AS (
    SELECT file_name, record_no, list_transform(
        list_transform(expected, lambda name: fields[list_position(header, name)]),
        lambda cell: if(cell IN (
            '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN',
            '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ), NULL, cell)
    ) AS v
    FROM lines
    WHERE record_no > 0
)
SELECT file_name, record_no, v[1] AS id, v[2] AS customer_id, v[3] AS month_name, v[4] AS full_name, v[5] AS age,
    v[6] AS ssn, v[7] AS occupation, v[8] AS annual_income, v[9] AS monthly_inhand_salary, v[10] AS num_bank_accounts,
    v[11] AS num_credit_card, v[12] AS interest_rate, v[13] AS num_of_loan, v[14] AS type_of_loan,
    v[15] AS delay_from_due_date, v[16] AS num_of_delayed_payment, v[17] AS changed_credit_limit,
    v[18] AS num_credit_inquiries, v[19] AS credit_mix, v[20] AS outstanding_debt, v[21] AS credit_utilization_ratio,
    v[22] AS credit_history_age, v[23] AS payment_of_min_amount, v[24] AS total_emi_per_month,
    v[25] AS amount_invested_monthly, v[26] AS payment_behaviour, v[27] AS monthly_balance, v[28] AS credit_score
FROM records
