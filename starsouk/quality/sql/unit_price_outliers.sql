-- Orders priced over five times or under a fifth of their product's lower median.
WITH usual AS (
    SELECT id_produit, count(*) AS product_orders,
           list(prix_unitaire ORDER BY prix_unitaire)[(count(*) + 1) // 2] AS median_price
    FROM fact_orders WHERE id_produit <> '' GROUP BY ALL
)
SELECT id_commande, id_produit, prix_unitaire, median_price, product_orders,
       if(prix_unitaire > median_price, 'high', 'low') AS direction
FROM fact_orders JOIN usual USING (id_produit)
WHERE prix_unitaire > 5 * median_price OR 5 * prix_unitaire < median_price
