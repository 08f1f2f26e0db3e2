-- Sales per day and city, with orders that came over a week late counted apart.
SELECT id_temps, id_region, count(*) FILTER (NOT late) AS nb_commandes,
       sum(if(late, 0, montant_ligne))::DECIMAL(20, 2) AS chiffre_affaires,
       sum(if(late, 0, a_retour))::BIGINT AS nb_retours, count(*) FILTER (late) AS late_orders,
       sum(if(late, montant_ligne, 0))::DECIMAL(20, 2) AS late_revenue
FROM dated_orders
JOIN (
    SELECT id_commande, received_at::DATE - order_date > 7 AS late
    FROM screened_orders WHERE reason IS NULL
) USING (id_commande)
GROUP BY ALL
