-- The category mart.
SELECT categorie, sous_categorie, marque, tranche_prix, annee, mois, est_ramadan,
       sum(quantite)::BIGINT AS total_quantite,
       sum(montant_ligne)::DECIMAL(20, 2) AS chiffre_affaires, sum(a_retour)::BIGINT AS nb_retours,
       @percent_of_rows(a_retour) AS taux_retour_pct
FROM dated_orders JOIN dim_product USING (id_produit) GROUP BY ALL
