-- The product dimension after all catalogue documents. New products are keyed in order of id.
WITH delivered AS (
    SELECT * EXCLUDE (line_no, file_id, record_no, received_at)
    FROM loadable_products
    JOIN (SELECT DISTINCT file_id, received_at FROM catalog_files) USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY id_produit ORDER BY received_at DESC, file_id DESC, record_no DESC
    ) = 1
), extracted AS (
    SELECT * EXCLUDE (sk_produit) FROM dim_product
), changed AS (
    SELECT * FROM delivered EXCEPT SELECT * FROM extracted
)
SELECT coalesce(
           d.sk_produit,
           (SELECT count(*) FROM dim_product)
           + row_number() OVER (PARTITION BY d.sk_produit IS NULL ORDER BY c.id_produit)
       ) AS sk_produit,
       c.*, if(d.sk_produit IS NULL, 'inserted', 'updated') AS outcome
FROM changed c LEFT JOIN dim_product d ON d.id_produit = c.id_produit
UNION ALL
SELECT *, 'unchanged' FROM dim_product ANTI JOIN changed USING (id_produit)
