-- The extracted and delivered product records that fit the dimension, in its shape.
SELECT line_no, file_id, record_no, id_produit, nom AS nom_produit, categorie, sous_categorie,
       marque, fournisseur, origine_pays,
       try_cast(round(c.prix_catalogue, 2) AS DECIMAL(10, 2)) AS prix_catalogue,
       tranche_prix, prix_manquant, actif, date_creation
FROM cleaned_catalog c
WHERE id_produit <> '' AND abs(round(c.prix_catalogue, 2)) < 100000000
