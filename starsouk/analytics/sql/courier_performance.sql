-- Couriers per year.
WITH couriers AS (
    SELECT id_livreur, annee, count(*) AS nb_commandes,
           count(*) FILTER (statut_commande = 'livree') AS nb_livrees,
           sum(a_retour)::BIGINT AS nb_retours, count(*) FILTER (delay < 0) AS n_backdated,
           count(*) FILTER (delay >= 0) AS n_timed,
           list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM (SELECT *, (date_livraison - date_complete)::INTEGER AS delay FROM dated_orders)
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), list_sum(delays)::DOUBLE / n_timed AS mean_days,
       delays[ceil(0.5 * n_timed)::BIGINT] AS median_days,
       delays[ceil(0.9 * n_timed)::BIGINT] AS p90_days
FROM couriers
