-- How the copies of each repeated order id differ.
WITH differing AS (
    SELECT id_commande, column_name FROM order_text
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no, received_at, id_commande))))
    GROUP BY ALL HAVING count(DISTINCT cell) > 1
), versions AS (
    SELECT id_commande, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (line_no, received_at) FROM order_text) GROUP BY ALL
), copies AS (
    SELECT id_commande, count(*) AS n_copies, min(line_no) AS first_line_no,
           min(line_no) FILTER (order_date IS NOT NULL AND quantity > 0 AND unit_price > 0)
               AS first_valid
    FROM screened_orders GROUP BY ALL HAVING count(*) > 1
)
SELECT id_commande, n_copies, first_line_no, n_versions,
       coalesce((SELECT string_agg(column_name, ',' ORDER BY column_name) FROM differing d
                 WHERE d.id_commande = copies.id_commande), '') AS differing_columns,
       coalesce(first_valid > first_line_no, false) AS valid_copy_lost
FROM copies JOIN versions USING (id_commande)
