-- The regional mart.
SELECT region_admin, nom_ville_standard, zone_geo, annee, mois, nom_mois, trimestre, est_ramadan,
       count(DISTINCT id_commande) AS nb_commandes,
       sum(montant_ligne)::DECIMAL(20, 2) AS chiffre_affaires,
       sum(montant_ligne)::DOUBLE / count(*) AS panier_moyen,
       sum(quantite)::BIGINT AS total_articles, sum(a_retour)::BIGINT AS nb_retours,
       @percent_of_rows(a_retour) AS taux_retour_pct
FROM dated_orders JOIN dim_region USING (id_region) GROUP BY ALL
