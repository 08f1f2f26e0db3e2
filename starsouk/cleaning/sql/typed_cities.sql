-- Every city text in orders and customers, with how often it occurs.
SELECT 'orders' AS source_name, ville_livraison AS raw_value, count(*) AS n_rows
FROM order_text GROUP BY ALL
UNION ALL
SELECT 'customers', coalesce(ville, ''), count(*) FROM raw_customers GROUP BY ALL
