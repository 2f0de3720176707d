-- The features that each message is scored on, and how many of them the vocabulary lacks.
WITH vocabulary AS {{category_vocabulary}},
latest AS (SELECT * FROM {{clean_credit_records}} QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)),
raw AS (
    SELECT DISTINCT *, list_transform(
        string_split(type_of_loan, ', '), lambda entry: nullif(ltrim(entry, 'and '), 'No Loan')
    ) AS loans
    FROM credit_feed
), cleaned AS (
    SELECT feed_no, own.id,
        coalesce(own.occupation, latest.occupation) AS occupation,
        coalesce(own.credit_mix, latest.credit_mix) AS credit_mix,
        coalesce(own.payment_of_min_amount, latest.payment_of_min_amount) AS payment_of_min_amount,
        coalesce(own.payment_behaviour, latest.payment_behaviour) AS payment_behaviour,
        coalesce(loans[-1], last_loan_1) AS last_loan_1,
        coalesce(loans[-2], last_loan_2) AS last_loan_2,
        coalesce(loans[-3], last_loan_3) AS last_loan_3,
        coalesce(loans[-4], last_loan_4) AS last_loan_4,
        coalesce(loans[-5], last_loan_5) AS last_loan_5,
        coalesce(loans[-6], last_loan_6) AS last_loan_6,
        coalesce(loans[-7], last_loan_7) AS last_loan_7,
        coalesce(loans[-8], last_loan_8) AS last_loan_8,
        coalesce(loans[-9], last_loan_9) AS last_loan_9
    FROM {{parsed_raw}} AS own LEFT JOIN latest USING (customer_id)
), unseen AS (
    SELECT feed_no, (count(*) - count(feature_index))::INT AS n_unseen
    FROM {{feature_cells}} LEFT JOIN vocabulary USING (feature, category)
    GROUP BY feed_no
)
SELECT * FROM cleaned JOIN unseen USING (feed_no)
