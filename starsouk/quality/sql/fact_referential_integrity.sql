-- Per dimension key, the fact rows that match nothing.
WITH orphans AS (
    SELECT 'id_temps' AS key_column, id_temps::VARCHAR AS orphan, montant_ligne
    FROM fact_orders ANTI JOIN dim_date USING (id_temps)
    UNION ALL
    SELECT 'id_region', id_region::VARCHAR, montant_ligne
    FROM fact_orders ANTI JOIN dim_region USING (id_region)
    UNION ALL
    SELECT 'id_client', id_client, montant_ligne
    FROM fact_orders ANTI JOIN dim_customer USING (id_client)
    UNION ALL
    SELECT 'id_produit', id_produit, montant_ligne
    FROM fact_orders ANTI JOIN dim_product USING (id_produit)
    UNION ALL
    SELECT unnest(['id_temps', 'id_region', 'id_client', 'id_produit']), NULL, NULL
)
SELECT key_column, (SELECT count(*) FROM fact_orders) AS n_facts, count(orphan) AS n_orphan_rows,
       count(DISTINCT orphan) AS n_orphan_keys,
       coalesce(sum(montant_ligne), 0)::DECIMAL(20, 2) AS orphan_revenue
FROM orphans GROUP BY key_column
