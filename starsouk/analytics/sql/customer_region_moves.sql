-- Moves between regions per month.
WITH placed AS (
    SELECT v.*, coalesce(region_admin, 'Autre Maroc') AS region_admin
    FROM customer_history v LEFT JOIN cities_by_name ON nom_ville_standard = ville
)
SELECT date_trunc('month', b.date_debut_validite)::DATE AS move_month,
       a.region_admin AS from_region, b.region_admin AS to_region,
       count(*) AS n_moves, count(DISTINCT a.id_client) AS n_customers,
       count(*) FILTER (a.segment <> b.segment) AS n_with_new_segment
FROM placed a JOIN placed b ON b.id_client = a.id_client AND b.version = a.version + 1
WHERE a.ville <> b.ville GROUP BY ALL
