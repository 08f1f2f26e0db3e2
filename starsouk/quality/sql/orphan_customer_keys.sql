-- The fact's customer ids that the dimension lacks.
SELECT id_client, count(*) AS nb_commandes, sum(montant_ligne)::DECIMAL(20, 2) AS chiffre_affaires,
       if(id_client IN (SELECT coalesce(id_client, '') FROM raw_customers),
          'deduplicated', 'unknown') AS cause
FROM fact_orders ANTI JOIN dim_customer USING (id_client) GROUP BY id_client
