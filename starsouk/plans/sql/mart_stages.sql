-- The marts' totals when created, when stale after later orders, and when refreshed.
WITH stages AS (
    SELECT unnest(['created', 'stale', 'refreshed']) AS stage
), seen AS (
    SELECT stage, f.*
    FROM dated_orders f
    JOIN screened_orders o ON o.id_commande = f.id_commande AND o.reason IS NULL
    JOIN stages ON stage = 'refreshed' OR o.received_at < '2026-12-01'
), cells AS (
    SELECT stage, 'mv_ventes_region' AS mart_name, sum(montant_ligne) AS revenue,
           sum(a_retour) AS returned
    FROM seen JOIN dim_region USING (id_region) GROUP BY stage, id_region, annee, mois, est_ramadan
    UNION ALL
    SELECT stage, 'mv_perf_categorie', sum(montant_ligne), sum(a_retour)
    FROM seen JOIN dim_product USING (id_produit)
    GROUP BY stage, categorie, sous_categorie, marque, tranche_prix, annee, mois, est_ramadan
    UNION ALL
    SELECT stage, 'mv_perf_mensuelle', sum(montant_ligne), sum(a_retour)
    FROM seen GROUP BY stage, annee, mois, est_ramadan
    UNION ALL
    SELECT stage, unnest(['mv_ventes_region', 'mv_perf_categorie', 'mv_perf_mensuelle']), NULL, NULL
    FROM stages
)
SELECT stage, mart_name, count(revenue) AS n_rows,
       coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS chiffre_affaires,
       coalesce(sum(returned), 0)::BIGINT AS nb_retours
FROM cells GROUP BY ALL
