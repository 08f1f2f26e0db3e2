-- Suppliers per year.
SELECT fournisseur, annee, count(DISTINCT id_produit) AS products_sold, count(*) AS nb_commandes,
       sum(montant_ligne)::DECIMAL(20, 2) AS chiffre_affaires,
       sum(if(NOT actif, montant_ligne, 0))::DECIMAL(20, 2) AS inactive_revenue,
       @percent_of_rows(a_retour) AS taux_retour_pct,
       (sum(quantite::HUGEINT * prix_unitaire) FILTER (prix_catalogue > 0))::DOUBLE
           / nullif(sum(quantite::HUGEINT * prix_catalogue) FILTER (prix_catalogue > 0), 0)::DOUBLE
           AS price_ratio
FROM dated_orders JOIN dim_product USING (id_produit) GROUP BY ALL
