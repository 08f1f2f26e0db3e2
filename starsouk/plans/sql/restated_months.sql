-- Each mart's months under the usual calendar and under a wider one that also flags Ramadan 2026.
WITH days AS (
    SELECT false AS revised, id_temps, annee, mois, est_ramadan FROM dim_date
    UNION ALL
    SELECT true, strftime(d, '%Y%m%d')::INTEGER, year(d)::SMALLINT, month(d)::SMALLINT,
           (coalesce(est_ramadan, 0) = 1 OR d BETWEEN '2026-02-18' AND '2026-03-19')::SMALLINT
    FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2035-12-31', INTERVAL 1 DAY) AS wide(d)
    LEFT JOIN dim_date ON date_complete = d::DATE
), sold AS (
    SELECT * FROM fact_orders JOIN days USING (id_temps)
), cells AS (
    SELECT 'mv_ventes_region' AS mart_name, revised, annee, mois, est_ramadan,
           sum(montant_ligne) AS revenue
    FROM sold JOIN dim_region USING (id_region)
    GROUP BY revised, annee, mois, est_ramadan, id_region
    UNION ALL
    SELECT 'mv_perf_categorie', revised, annee, mois, est_ramadan, sum(montant_ligne)
    FROM sold JOIN dim_product USING (id_produit)
    GROUP BY revised, annee, mois, est_ramadan, categorie, sous_categorie, marque, tranche_prix
    UNION ALL
    SELECT 'mv_perf_mensuelle', revised, annee, mois, est_ramadan, sum(montant_ligne)
    FROM sold GROUP BY revised, annee, mois, est_ramadan
), months AS (
    SELECT annee, mois, est_ramadan, count(*) FILTER (NOT revised) AS days_before,
           count(*) FILTER (revised) AS days_after
    FROM days GROUP BY ALL
)
SELECT mart_name, annee, mois, est_ramadan, days_before, days_after,
       count(*) FILTER (NOT revised) AS rows_before, count(*) FILTER (revised) AS rows_after,
       sum(if(revised, 0, revenue))::DECIMAL(20, 2) AS revenue_before,
       sum(if(revised, revenue, 0))::DECIMAL(20, 2) AS revenue_after
FROM cells JOIN months USING (annee, mois, est_ramadan) GROUP BY ALL
