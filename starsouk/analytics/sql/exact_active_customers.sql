-- The exact counts that the customer sketches estimate.
WITH spread AS (
    SELECT unnest(['month', 'quarter', 'year']) AS grain, date_complete, id_client,
           coalesce(region_admin, 'Autre Maroc') AS region_admin
    FROM dated_orders LEFT JOIN dim_region USING (id_region)
)
SELECT grain, date_trunc(grain, date_complete)::DATE AS period_start, region_admin,
       count(*) AS nb_commandes, count(DISTINCT id_client) AS nb_clients
FROM spread GROUP BY grain, period_start, ROLLUP (region_admin)
