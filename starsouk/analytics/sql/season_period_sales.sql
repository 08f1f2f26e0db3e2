-- The orders of each sales period.
WITH members AS (
    SELECT period_id, id_client, amount, count(*) OVER (PARTITION BY id_commande) AS periods
    FROM screened_orders
    JOIN season_periods ON order_date BETWEEN date_debut AND coalesce(date_fin, DATE '9999-12-31')
    WHERE reason IS NULL
)
SELECT period_id, libelle, count(amount) AS nb_commandes,
       count(DISTINCT id_client) AS nb_clients_actifs,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS chiffre_affaires,
       coalesce(sum(amount) FILTER (periods = 1), 0)::DECIMAL(20, 2) AS exclusive_revenue
FROM season_periods LEFT JOIN members USING (period_id) GROUP BY ALL
