SELECT row_no, customer_id, list_position(
    ['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november',
     'december'],
    if(regexp_full_match(month_name, '[A-Za-z]+'), lower(month_name), '')
) AS month_no
FROM credit_records
