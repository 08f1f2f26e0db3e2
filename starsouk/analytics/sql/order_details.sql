-- Every order in the calendar with its day, place, product and customer.
SELECT id_commande, statut_commande, mode_paiement, id_livreur,
       date_complete, semaine, nom_jour, est_weekend, est_ramadan,
       ville_livraison, coalesce(r.region_admin, 'Autre Maroc') AS region_admin,
       coalesce(r.zone_geo, 'Inconnue') AS zone_geo,
       id_produit, nom_produit, categorie, marque, tranche_prix,
       id_client, sexe, age, canal_acquisition, quantite, prix_unitaire, montant_ligne, a_retour
FROM dated_orders
LEFT JOIN dim_region r USING (id_region)
LEFT JOIN dim_product USING (id_produit)
LEFT JOIN (SELECT * FROM first_accounts WHERE id_client <> '') USING (id_client)
