-- Cleaned product records: those of the extract have a line_no, delivered ones a file_id.
SELECT line_no, file_id, record_no, id_produit, nom, @tidy(categorie) AS categorie,
       @tidy(sous_categorie) AS sous_categorie, @tidy(marque) AS marque,
       @tidy(fournisseur) AS fournisseur, @tidy(origine_pays) AS origine_pays,
       coalesce(price, 0)::DECIMAL(18, 6) AS prix_catalogue,
       (price IS NULL)::SMALLINT AS prix_manquant,
       CASE
           WHEN price < 0 THEN NULL
           WHEN coalesce(price, 0) = 0 THEN 'Non renseigné'
           WHEN price < 100 THEN '< 100 MAD'
           WHEN price < 500 THEN '100-500 MAD'
           WHEN price < 1000 THEN '500-1000 MAD'
           WHEN price < 5000 THEN '1000-5000 MAD'
           ELSE '> 5000 MAD'
       END AS tranche_prix,
       CASE WHEN actif IN ('True', 'true') THEN true WHEN actif IN ('False', 'false') THEN false END
           AS actif,
       @iso_date(date_creation) AS date_creation
FROM (
    SELECT * EXCLUDE (prix_catalogue), @number(prix_catalogue) AS price FROM raw_products
    UNION ALL BY NAME
    SELECT * EXCLUDE (prix_catalogue), prix_catalogue AS price FROM scan_products_json
)
