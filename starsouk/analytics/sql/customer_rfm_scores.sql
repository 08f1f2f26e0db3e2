-- Recency, frequency and spend of every buyer, with quintile scores.
WITH buyers AS (
    SELECT id_client, (DATE '2026-04-30' - max(date_complete))::INTEGER AS recency_days,
           count(*) AS frequency, sum(montant_ligne)::DECIMAL(20, 2) AS monetary
    FROM dated_orders
    WHERE statut_commande = 'livree' AND date_complete <= '2026-04-30' AND id_client <> ''
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
