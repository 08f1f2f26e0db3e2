-- The values that fill at least 1% of a key column of the order feed.
SELECT column_name, raw_value, count(*) AS approx_rows
FROM order_text
UNPIVOT (raw_value FOR column_name IN (id_client, id_produit, id_livreur, ville_livraison))
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM raw_orders)
