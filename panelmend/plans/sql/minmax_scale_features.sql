SELECT row_no, CASE
    WHEN COLUMNS(* EXCLUDE (row_no)) = min(COLUMNS(* EXCLUDE (row_no))) OVER () THEN 0
    ELSE (COLUMNS(* EXCLUDE (row_no))::DOUBLE - min(COLUMNS(* EXCLUDE (row_no))) OVER ())
        / (max(COLUMNS(* EXCLUDE (row_no))::DOUBLE) OVER () - min(COLUMNS(* EXCLUDE (row_no))) OVER ())
END AS "\0"
FROM (
    SELECT row_no, num_credit_card, credit_utilization_ratio, credit_history_age, outstanding_debt, num_of_loan,
        num_of_delayed_payment, delay_from_due_date
    FROM {{clean_credit_records}}
)
