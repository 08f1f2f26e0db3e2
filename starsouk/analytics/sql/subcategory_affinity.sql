-- The buyers that every two shelves have in common.
WITH bought AS (
    SELECT DISTINCT id_client, categorie, sous_categorie
    FROM fact_orders JOIN dim_product USING (id_produit)
    WHERE statut_commande = 'livree' AND id_client <> ''
      AND categorie <> '' AND sous_categorie <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY categorie, sous_categorie) AS buyers FROM bought
), shared AS (
    SELECT a.categorie AS categorie_a, a.sous_categorie AS sous_categorie_a,
           b.categorie AS categorie_b, b.sous_categorie AS sous_categorie_b,
           a.buyers AS buyers_a, b.buyers AS buyers_b, count(*) AS buyers_both
    FROM counted a JOIN counted b USING (id_client)
    WHERE [a.categorie, a.sous_categorie] < [b.categorie, b.sous_categorie] GROUP BY ALL
)
SELECT *,
       buyers_both * (SELECT count(DISTINCT id_client) FROM bought) / (buyers_a * buyers_b) AS lift
FROM shared
