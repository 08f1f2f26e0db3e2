-- The clean orders that fit the fact's types, with their keys.
SELECT row_number() OVER (ORDER BY line_no) AS id_fait, id_commande, id_client, id_produit,
       strftime(date_commande, '%Y%m%d')::INTEGER AS id_temps, coalesce(id_region, -1) AS id_region,
       round(quantite)::INTEGER AS quantite,
       round(prix_unitaire, 2)::DECIMAL(10, 2) AS prix_unitaire,
       montant_ligne::DECIMAL(10, 2) AS montant_ligne, statut AS statut_commande, mode_paiement,
       ville_livraison, id_livreur, date_livraison, a_retour
FROM clean_orders LEFT JOIN cities_by_name ON nom_ville_standard = ville_livraison
WHERE line_no IN (SELECT line_no FROM screened_orders WHERE reason IS NULL)
