WITH loans AS (
    SELECT row_no, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS slot
    FROM (SELECT row_no, list_reverse(string_split(type_of_loan, ', ')) AS entries FROM credit_records)
)
SELECT row_no, slot, ltrim(entry, 'and ') AS loan_type, max(slot) OVER () - slot + 1 AS padded_position,
    max(slot) OVER () AS width
FROM loans
