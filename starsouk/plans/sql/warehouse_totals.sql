-- Rows and revenue of the eight tables of a full build.
SELECT table_name, n_rows, revenue::DECIMAL(20, 2) AS chiffre_affaires
FROM (
    SELECT 'dim_temps' AS table_name, count(*) AS n_rows, NULL AS revenue FROM dim_date
    UNION ALL SELECT 'dim_region', count(*), NULL FROM dim_region
    UNION ALL SELECT 'dim_client', count(*), NULL FROM dim_customer
    UNION ALL SELECT 'dim_produit', count(*), NULL FROM dim_product
    UNION ALL SELECT 'fact_commandes', count(*), coalesce(sum(montant_ligne), 0) FROM fact_orders
    UNION ALL
    SELECT 'mv_ventes_region', count(*), coalesce(sum(chiffre_affaires), 0) FROM sales_by_region
    UNION ALL
    SELECT 'mv_perf_categorie', count(*), coalesce(sum(chiffre_affaires), 0)
    FROM category_performance
    UNION ALL
    SELECT 'mv_perf_mensuelle', count(*), coalesce(sum(chiffre_affaires), 0)
    FROM monthly_performance
)
