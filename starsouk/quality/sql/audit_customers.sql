-- Customer rows removed or flagged per rule.
SELECT 'rows_in' AS rule, count(*) AS n_rows FROM raw_customers
UNION ALL SELECT 'duplicates', count(*) FROM customer_survivors WHERE NOT kept
UNION ALL SELECT 'implausible_birth_dates', count(*)
FROM customer_survivors JOIN validate_customer_fields USING (line_no)
WHERE kept AND birth_implausible
UNION ALL SELECT 'invalid_emails', count(*) FROM clean_customers WHERE NOT email_valide
UNION ALL SELECT 'rows_out', count(*) FROM clean_customers
