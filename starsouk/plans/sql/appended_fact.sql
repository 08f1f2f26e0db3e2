-- The fact after three loads by arrival. An id belongs to the first load that received it.
WITH arrivals AS (
    SELECT *, CASE
        WHEN received_at < '2026-05-01' THEN 1 WHEN received_at < '2026-12-01' THEN 2 ELSE 3
    END AS load_no
    FROM screened_orders
    QUALIFY row_number() OVER (PARTITION BY id_commande ORDER BY load_no, line_no) = 1
)
SELECT row_number() OVER (ORDER BY load_no, line_no) AS id_fait, id_commande, id_client, id_produit,
       strftime(order_date, '%Y%m%d')::INTEGER AS id_temps, coalesce(id_region, -1) AS id_region,
       round(quantity)::INTEGER AS quantite, round(unit_price, 2)::DECIMAL(10, 2) AS prix_unitaire,
       amount::DECIMAL(10, 2) AS montant_ligne, s.statut AS statut_commande, mode_paiement,
       c.ville AS ville_livraison, if(id_livreur = '', 'INCONNU', id_livreur) AS id_livreur,
       d.parsed_date AS date_livraison, s.a_retour, load_no
FROM arrivals o
JOIN parse_order_dates d ON d.column_name = 'date_livraison' AND d.raw_value = o.date_livraison
JOIN normalize_order_status s ON s.raw_value = o.statut
JOIN harmonize_cities c ON c.source_name = 'orders' AND c.raw_value = o.ville_livraison
LEFT JOIN cities_by_name ON nom_ville_standard = c.ville
WHERE order_date IS NOT NULL AND quantity > 0 AND unit_price > 0
  AND round(quantity) <= 2147483647 AND greatest(round(unit_price, 2), amount) < 100000000
