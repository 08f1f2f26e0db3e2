-- Products and revenue per category and price band under the old and the new catalogue.
WITH sales AS (
    SELECT id_produit, sum(montant_ligne) AS revenue FROM dated_orders GROUP BY ALL
), catalogues AS (
    SELECT false AS is_new, id_produit, categorie, tranche_prix FROM dim_product
    UNION ALL
    SELECT true, id_produit, categorie, tranche_prix FROM upserted_products
)
SELECT categorie, tranche_prix, count(*) FILTER (NOT is_new) AS products_before,
       count(*) FILTER (is_new) AS products_after,
       coalesce(sum(revenue) FILTER (NOT is_new), 0)::DECIMAL(20, 2) AS revenue_before,
       coalesce(sum(revenue) FILTER (is_new), 0)::DECIMAL(20, 2) AS revenue_after
FROM catalogues LEFT JOIN sales USING (id_produit) GROUP BY ALL
