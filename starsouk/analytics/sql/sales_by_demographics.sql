-- Customers and their orders by gender, age decade and channel.
SELECT sexe, (age // 10 * 10)::INTEGER AS age_decade, canal_acquisition,
       count(DISTINCT id_client) AS nb_clients,
       count(DISTINCT id_client) FILTER (id_fait IS NOT NULL) AS nb_clients_actifs,
       count(id_fait) AS nb_commandes,
       coalesce(sum(montant_ligne), 0)::DECIMAL(20, 2) AS chiffre_affaires,
       coalesce(sum(a_retour), 0)::BIGINT AS nb_retours,
       sum(montant_ligne)::DOUBLE / count(id_fait) AS panier_moyen
FROM first_accounts LEFT JOIN fact_orders USING (id_client) WHERE id_client <> '' GROUP BY ALL
