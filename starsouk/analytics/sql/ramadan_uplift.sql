-- Daily revenue per category inside and outside Ramadan.
WITH days AS (
    SELECT annee, sum(est_ramadan) AS inside, sum(1 - est_ramadan) AS outside
    FROM dim_date WHERE annee BETWEEN 2023 AND 2025 GROUP BY ALL
), revenue AS (
    SELECT annee, categorie, sum(chiffre_affaires * est_ramadan)::DECIMAL(20, 2) AS ramadan_revenue,
           sum(chiffre_affaires * (1 - est_ramadan))::DECIMAL(20, 2) AS other_revenue
    FROM category_performance GROUP BY ALL
)
SELECT revenue.*, ramadan_revenue::DOUBLE / inside AS ramadan_daily,
       other_revenue::DOUBLE / outside AS other_daily,
       ramadan_daily / nullif(other_daily, 0) AS uplift
FROM revenue JOIN days USING (annee)
