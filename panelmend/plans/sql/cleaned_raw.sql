-- The rows of `raw`, cleaned per data_set with each customer's rows in the order of the unique place.
WITH parsed AS {{parsed_raw}},
known AS (
    SELECT *, list_transform(
        string_split(type_of_loan, ', '), lambda entry: nullif(ltrim(entry, 'and '), 'No Loan')
    ) AS loans
    FROM parsed
    WHERE customer_id IS NOT NULL
), kept AS (
    SELECT data_set, place,
        max(value) FILTER (field = 'age' AND z <= 80) AS kept_age,
        max(value) FILTER (field = 'num_bank_accounts' AND abs(z) <= 2) AS kept_accounts,
        max(value) FILTER (field = 'num_credit_card' AND abs(z) <= 2) AS kept_cards,
        max(value) FILTER (field = 'total_emi_per_month' AND z <= 10000) AS kept_emi
    FROM {{scored_cells}}
    GROUP BY ALL
), delay_modes AS (
    SELECT data_set, customer_id, median(value) AS usual_delays
    FROM (
        SELECT data_set, customer_id, num_of_delayed_payment AS value FROM known WHERE value IS NOT NULL
        GROUP BY 1, 2, 3 QUALIFY rank() OVER (PARTITION BY data_set, customer_id ORDER BY count(*) DESC) = 1
    )
    GROUP BY ALL
), limit_modes AS (
    SELECT data_set, customer_id, avg(value) AS usual_limit_change
    FROM (
        SELECT data_set, customer_id, changed_credit_limit AS value FROM known WHERE value IS NOT NULL
        GROUP BY 1, 2, 3 QUALIFY rank() OVER (PARTITION BY data_set, customer_id ORDER BY count(*) DESC) = 1
    )
    GROUP BY ALL
), behaviour_modes AS (
    SELECT data_set, customer_id, if(count(*) = 1, min(value), NULL) AS usual_behaviour
    FROM (
        SELECT data_set, customer_id, payment_behaviour AS value FROM known WHERE value IS NOT NULL
        GROUP BY 1, 2, 3 QUALIFY rank() OVER (PARTITION BY data_set, customer_id ORDER BY count(*) DESC) = 1
    )
    GROUP BY ALL
), income_modes AS (
    SELECT data_set, customer_id, monthly_inhand_salary, annual_income AS usual_income
    FROM known
    WHERE annual_income IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY data_set, customer_id, monthly_inhand_salary ORDER BY count(*) DESC, annual_income
    ) = 1
), measured AS (
    SELECT *,
        median(usual_income) OVER customer AS median_income,
        row_number() OVER (customer ORDER BY place) AS row_position
    FROM known
    LEFT JOIN kept USING (data_set, place)
    LEFT JOIN delay_modes USING (data_set, customer_id)
    LEFT JOIN limit_modes USING (data_set, customer_id)
    LEFT JOIN behaviour_modes USING (data_set, customer_id)
    LEFT JOIN income_modes USING (data_set, customer_id, monthly_inhand_salary)
    WINDOW customer AS (PARTITION BY data_set, customer_id)
), checked AS (
    SELECT *, if(median_income = 0, usual_income > 0, (usual_income - median_income) / median_income > 500) AS spike
    FROM measured
), gaps AS (
    SELECT data_set, customer_id, place,
        kept_age AS f_age, kept_accounts AS f_accounts, kept_cards AS f_cards, occupation AS f_occupation,
        if(spike, NULL, usual_income) AS f_income, num_credit_inquiries AS f_inquiries, credit_mix AS f_mix,
        payment_behaviour AS f_behaviour,
        loans[-9] AS last_loan_9, loans[-8] AS last_loan_8, loans[-7] AS last_loan_7,
        loans[-6] AS last_loan_6, loans[-5] AS last_loan_5, loans[-4] AS last_loan_4,
        loans[-3] AS last_loan_3, loans[-2] AS last_loan_2, loans[-1] AS last_loan_1
    FROM checked
), filled AS (
    SELECT data_set, place, coalesce(
        last_value(COLUMNS('^(f_|last_loan_).*') IGNORE NULLS) OVER (customer ORDER BY place),
        last_value(COLUMNS('^(f_|last_loan_).*') IGNORE NULLS) OVER (customer ORDER BY place DESC)
    ) AS "\0"
    FROM gaps
    WINDOW customer AS (PARTITION BY data_set, customer_id)
), fractional AS (
    SELECT data_set, place, id, customer_id,
        f_age AS age,
        f_occupation AS occupation,
        f_income AS annual_income,
        if(f_income IS NULL, NULL, coalesce(
            last_value(if(spike, NULL, monthly_inhand_salary) IGNORE NULLS) OVER (same_income ORDER BY place),
            last_value(if(spike, NULL, monthly_inhand_salary) IGNORE NULLS) OVER (same_income ORDER BY place DESC)
        )) AS monthly_inhand_salary,
        f_accounts AS num_bank_accounts,
        f_cards AS num_credit_card,
        median(interest_rate) OVER customer AS interest_rate,
        coalesce(len(loans), 0) AS num_of_loan,
        delay_from_due_date,
        coalesce(num_of_delayed_payment, usual_delays) AS num_of_delayed_payment,
        coalesce(changed_credit_limit, usual_limit_change) AS changed_credit_limit,
        f_inquiries AS num_credit_inquiries,
        f_mix AS credit_mix,
        outstanding_debt,
        credit_utilization_ratio,
        min(credit_history_age) OVER customer + row_position
            - first_value(row_position) OVER (customer ORDER BY credit_history_age NULLS LAST, place)
            AS credit_history_age,
        coalesce(payment_of_min_amount, CASE
            WHEN count(payment_of_min_amount) OVER customer = 0 THEN NULL
            WHEN avg((payment_of_min_amount = 'Yes')::INT) OVER customer > 0.5 THEN 'Yes'
            ELSE 'No'
        END) AS payment_of_min_amount,
        kept_emi AS total_emi_per_month,
        coalesce(amount_invested_monthly, median(amount_invested_monthly) OVER customer) AS amount_invested_monthly,
        coalesce(usual_behaviour, f_behaviour) AS payment_behaviour,
        coalesce(monthly_balance, median(monthly_balance) OVER customer) AS monthly_balance,
        COLUMNS('^last_loan_'),
        credit_score
    FROM checked JOIN filled USING (data_set, place)
    WINDOW customer AS (PARTITION BY data_set, customer_id),
        same_income AS (PARTITION BY data_set, customer_id, f_income)
    UNION ALL BY NAME
    SELECT data_set, place, id, delay_from_due_date, outstanding_debt, credit_utilization_ratio, total_emi_per_month,
        credit_score
    FROM parsed
    WHERE customer_id IS NULL
)
SELECT * FROM {{whole_counts}}
