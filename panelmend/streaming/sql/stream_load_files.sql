SELECT * FROM {{load_credit_files}}
