-- Orders whose id, trimmed and lower-cased, is that of one received earlier.
SELECT id_commande, first(id_commande) OVER arrivals AS first_id_commande,
       (id_client, id_produit, order_date, amount)
           = first((id_client, id_produit, order_date, amount)) OVER arrivals AS same_order,
       amount::DECIMAL(10, 2) AS montant_ligne
FROM screened_orders WHERE reason IS NULL AND @fold(id_commande) <> ''
WINDOW arrivals AS (PARTITION BY @fold(id_commande) ORDER BY received_at, id_commande)
QUALIFY id_commande <> first_id_commande
