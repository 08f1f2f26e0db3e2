-- The monthly mart.
SELECT annee, mois, nom_mois, trimestre, est_ramadan, count(DISTINCT id_commande) AS nb_commandes,
       count(DISTINCT id_client) AS nb_clients_actifs,
       sum(montant_ligne)::DECIMAL(20, 2) AS chiffre_affaires,
       sum(montant_ligne)::DOUBLE / count(*) AS panier_moyen, sum(a_retour)::BIGINT AS nb_retours,
       @percent_of_rows(a_retour) AS taux_retour_pct
FROM dated_orders GROUP BY ALL
