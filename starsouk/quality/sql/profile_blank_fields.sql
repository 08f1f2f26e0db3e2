-- The columns that hold empty texts.
WITH cells AS (
    SELECT 'raw_orders' AS source_name, column_name, cell FROM raw_orders
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no, received_at))))
    UNION ALL
    SELECT 'raw_customers', column_name, cell FROM raw_customers
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'raw_products', column_name, cell FROM raw_products
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
)
SELECT source_name, column_name, count(*) FILTER (cell = '') AS n_blank, count(*) AS n_rows
FROM cells GROUP BY ALL HAVING n_blank > 0
