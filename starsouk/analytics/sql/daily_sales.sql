-- Every calendar day with its sales.
SELECT dim_date.*, count(id_fait) AS nb_commandes, count(DISTINCT id_client) AS nb_clients_actifs,
       coalesce(sum(quantite), 0)::BIGINT AS total_articles,
       coalesce(sum(montant_ligne), 0)::DECIMAL(20, 2) AS chiffre_affaires,
       coalesce(sum(a_retour), 0)::BIGINT AS nb_retours
FROM dim_date LEFT JOIN fact_orders USING (id_temps) GROUP BY ALL
