-- Inactive and unpriced catalogue records.
SELECT 'rows_in' AS rule, count(*) AS n_rows FROM raw_products
UNION ALL SELECT 'inactive', count(*) FROM clean_products WHERE NOT actif
UNION ALL SELECT 'missing_prices', count(*) FROM clean_products WHERE prix_manquant = 1
UNION ALL SELECT 'rows_out', count(*) FROM clean_products
