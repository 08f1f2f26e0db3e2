-- The five best sellers per region and quarter.
WITH sales AS (
    SELECT region_admin, annee, trimestre, id_produit, nom_produit,
           sum(quantite)::BIGINT AS total_quantite,
           sum(montant_ligne)::DECIMAL(20, 2) AS chiffre_affaires
    FROM dated_orders JOIN dim_region USING (id_region) JOIN dim_product USING (id_produit)
    WHERE statut_commande = 'livree' GROUP BY ALL
)
SELECT region_admin, annee, trimestre,
       row_number() OVER (market ORDER BY chiffre_affaires DESC, id_produit)::INTEGER
           AS product_rank,
       id_produit, nom_produit, total_quantite, chiffre_affaires,
       chiffre_affaires::DOUBLE / nullif(sum(chiffre_affaires) OVER market, 0)::DOUBLE
           AS revenue_share
FROM sales WINDOW market AS (PARTITION BY region_admin, annee, trimestre)
QUALIFY product_rank <= 5
