SELECT customer_id, field, count(value) AS n_values, median_value, mad FROM {{scored_record_cells}} GROUP BY ALL
