-- Order rows removed or repaired per rule.
SELECT 'rows_in' AS rule, count(*) AS n_rows FROM raw_orders
UNION ALL SELECT 'duplicates', count(*) FROM screened_orders WHERE reason = 'duplicate'
UNION ALL SELECT 'bad_dates', count(*) FROM screened_orders WHERE reason = 'bad_date'
UNION ALL SELECT 'unknown_couriers', count(*) FROM screened_orders
WHERE line_no = first_line_no AND order_date IS NOT NULL AND id_livreur IN ('', 'INCONNU')
UNION ALL SELECT 'bad_quantities', count(*) FROM screened_orders WHERE reason = 'bad_quantity'
UNION ALL SELECT 'bad_prices', count(*) FROM screened_orders WHERE reason = 'bad_price'
UNION ALL SELECT 'unknown_statuses', count(*) FROM clean_orders WHERE statut = 'inconnu'
UNION ALL SELECT 'rows_out', count(*) FROM clean_orders
