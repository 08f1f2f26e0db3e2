-- Key, presence, length and range violations in the cleaned data.
WITH texts AS (
    SELECT 'clean_orders' AS dataset, 'id_commande' AS key_column, column_name, cell
    FROM clean_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        id_commande, id_client, id_produit, statut, mode_paiement, ville_livraison, id_livreur))
    UNION ALL
    SELECT 'clean_customers', 'id_client', column_name, cell
    FROM clean_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        id_client, nom, prenom, nom_complet, email, sexe, ville, region_admin, zone_geo, segment,
        canal_acquisition))
    UNION ALL
    SELECT 'clean_products', 'id_produit', column_name, cell
    FROM clean_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        id_produit, nom, categorie, sous_categorie, marque, fournisseur, origine_pays,
        tranche_prix))
    UNION ALL
    SELECT 'dim_region', 'nom_ville_standard', column_name, cell
    FROM dim_region UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        code_ville, nom_ville_standard, province, region_admin, zone_geo))
), limited AS (
    SELECT *, CASE
        WHEN column_name = 'sexe' THEN 10
        WHEN starts_with(column_name, 'id_') OR column_name = 'code_ville' THEN 20
        WHEN column_name = 'tranche_prix' THEN 30
        WHEN column_name IN ('statut', 'mode_paiement', 'zone_geo', 'segment', 'canal_acquisition')
            THEN 50
        WHEN column_name IN ('province', 'region_admin', 'fournisseur') THEN 150
        WHEN column_name IN ('nom_complet', 'email') THEN 200
        WHEN column_name = 'nom' AND dataset = 'clean_products' THEN 300
        ELSE 100
    END AS max_length
    FROM texts
)
SELECT dataset, column_name, 'length' AS check_name,
       count(*) FILTER (length(cell) > max_length) AS n_violations
FROM limited GROUP BY ALL
UNION ALL
SELECT dataset, column_name, 'unique', count(cell) - count(DISTINCT cell)
FROM texts WHERE column_name = key_column GROUP BY ALL
UNION ALL
SELECT dataset, column_name, 'present', count(*) FILTER (coalesce(cell, '') = '')
FROM texts WHERE column_name = key_column GROUP BY ALL
UNION ALL
SELECT 'clean_orders', 'quantite', 'range', count(*)
FROM clean_orders WHERE round(quantite) > 2147483647
UNION ALL
SELECT 'clean_orders', 'prix_unitaire', 'range', count(*)
FROM clean_orders WHERE round(prix_unitaire, 2) >= 100000000
UNION ALL
SELECT 'clean_orders', 'montant_ligne', 'range', count(*)
FROM clean_orders WHERE montant_ligne >= 100000000
UNION ALL
SELECT 'clean_products', 'prix_catalogue', 'range', count(*)
FROM clean_products WHERE abs(round(prix_catalogue, 2)) >= 100000000
