-- The last loadable record of each extracted product.
SELECT row_number() OVER (ORDER BY line_no) AS sk_produit, * EXCLUDE (line_no, file_id, record_no)
FROM (SELECT * FROM loadable_products QUALIFY line_no = max(line_no) OVER (PARTITION BY id_produit))
