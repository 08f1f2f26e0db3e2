-- The column profile that a lossless trip through CSV and JSON files must give.
WITH cells AS (
    SELECT 'raw_orders' AS source_name, column_name, coalesce(cell, '') AS cell FROM raw_orders
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no, received_at))))
    UNION ALL
    SELECT 'raw_customers', column_name, coalesce(cell, '') FROM raw_customers
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'raw_cities', column_name, coalesce(cell, '') FROM raw_cities
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'raw_products', column_name, cell FROM raw_products
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
)
SELECT source_name, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(*) FILTER (cell = '') AS n_empty, count(DISTINCT cell) AS n_distinct,
       coalesce(sum(length(cell)), 0)::BIGINT AS n_chars
FROM cells GROUP BY ALL
