-- Per table, the rows whose texts all fit their database columns, and the others.
WITH checked AS (
    SELECT 'dim_temps' AS table_name, false AS overlong, NULL AS amount FROM dim_date
    UNION ALL
    SELECT 'dim_region',
           length(code_ville) > 20 OR length(nom_ville_standard) > 100 OR length(zone_geo) > 50
           OR greatest(length(province), length(region_admin)) > 150, NULL
    FROM dim_region
    UNION ALL
    SELECT 'dim_client',
           length(id_client) > 20 OR greatest(length(nom_complet), length(email)) > 200
           OR greatest(length(nom), length(prenom), length(ville)) > 100
           OR length(region_admin) > 150
           OR greatest(length(zone_geo), length(canal_acquisition)) > 50, NULL
    FROM dim_customer
    UNION ALL
    SELECT 'dim_produit',
           length(id_produit) > 20 OR length(nom_produit) > 300 OR length(fournisseur) > 150
           OR greatest(length(categorie), length(sous_categorie)) > 100
           OR greatest(length(marque), length(origine_pays)) > 100, NULL
    FROM dim_product
    UNION ALL
    SELECT 'fact_commandes',
           greatest(length(id_commande), length(id_client)) > 20
           OR greatest(length(id_produit), length(id_livreur)) > 20
           OR length(mode_paiement) > 50 OR length(ville_livraison) > 100, montant_ligne
    FROM fact_orders
)
SELECT table_name, count(*) FILTER (overlong IS NOT TRUE) AS n_loaded,
       count(*) FILTER (overlong) AS n_rejected,
       sum(amount * (overlong IS NOT TRUE)::INTEGER)::DECIMAL(20, 2) AS chiffre_affaires
FROM checked GROUP BY ALL
