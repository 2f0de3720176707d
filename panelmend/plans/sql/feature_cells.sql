-- One row per row of `cleaned` and categorical feature.
SELECT *, unnest(range(13)) AS feature_no,
    unnest([
        'occupation', 'credit_mix', 'payment_of_min_amount', 'payment_behaviour', 'last_loan_1', 'last_loan_2',
        'last_loan_3', 'last_loan_4', 'last_loan_5', 'last_loan_6', 'last_loan_7', 'last_loan_8', 'last_loan_9'
    ]) AS feature,
    unnest(list_transform([
        occupation, credit_mix, payment_of_min_amount, payment_behaviour, last_loan_1, last_loan_2,
        last_loan_3, last_loan_4, last_loan_5, last_loan_6, last_loan_7, last_loan_8, last_loan_9
    ], lambda value: coalesce(value, 'Unknown'))) AS category
FROM cleaned
