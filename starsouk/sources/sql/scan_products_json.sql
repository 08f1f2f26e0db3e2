-- One row per element of the root list of every valid catalogue document.
WITH documents AS (
    SELECT DISTINCT file_id, if(json_valid(content), content, '{}') AS document FROM catalog_files
), lists AS (
    SELECT file_id, json_extract(document, '$.produits[*]') AS elements
    FROM documents WHERE json_type(document, '$.produits') = 'ARRAY'
), records AS (
    SELECT file_id, generate_subscripts(elements, 1)::INTEGER AS record_no, unnest(elements) AS item
    FROM lists
), fields AS (
    SELECT file_id, record_no, item ->> 'id_produit' AS id_produit, item ->> 'nom' AS nom,
           item ->> 'categorie' AS categorie, item ->> 'sous_categorie' AS sous_categorie,
           item ->> 'marque' AS marque, item ->> 'fournisseur' AS fournisseur,
           item ->> 'prix_catalogue' AS prix_catalogue, item ->> 'origine_pays' AS origine_pays,
           item ->> 'date_creation' AS date_creation, item ->> 'actif' AS actif
    FROM records
)
SELECT * REPLACE (@number(prix_catalogue) AS prix_catalogue) FROM fields
