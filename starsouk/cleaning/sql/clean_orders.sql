-- The valid first copy of every order, typed and normalized.
SELECT line_no, id_commande, id_client, id_produit, order_date AS date_commande,
       d.parsed_date AS date_livraison, quantity AS quantite, unit_price AS prix_unitaire,
       s.statut, mode_paiement, c.ville AS ville_livraison,
       if(id_livreur = '', 'INCONNU', id_livreur) AS id_livreur, amount AS montant_ligne, s.a_retour
FROM screened_orders o
JOIN parse_order_dates d ON d.column_name = 'date_livraison' AND d.raw_value = o.date_livraison
JOIN normalize_order_status s ON s.raw_value = o.statut
JOIN harmonize_cities c ON c.source_name = 'orders' AND c.raw_value = o.ville_livraison
WHERE reason IS NULL OR reason = 'out_of_range'
