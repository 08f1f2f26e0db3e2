-- Each region's revenue in every month of the regional mart, with growth and year to date.
WITH sold AS (
    SELECT region_admin, annee::INTEGER * 12 + mois - 1 AS month_no,
           sum(chiffre_affaires) AS revenue
    FROM sales_by_region GROUP BY ALL
), grid AS (
    SELECT region_admin,
           unnest((SELECT generate_series(min(month_no), max(month_no)) FROM sold)) AS month_no
    FROM (SELECT DISTINCT region_admin FROM sold)
), filled AS (
    SELECT region_admin, (month_no // 12)::SMALLINT AS annee, (month_no % 12 + 1)::SMALLINT AS mois,
           coalesce(revenue, 0)::DECIMAL(20, 2) AS chiffre_affaires
    FROM grid LEFT JOIN sold USING (region_admin, month_no)
)
SELECT *,
       chiffre_affaires::DOUBLE / nullif(lag(chiffre_affaires, 1) OVER timeline, 0)::DOUBLE - 1
           AS mom_growth,
       chiffre_affaires::DOUBLE / nullif(lag(chiffre_affaires, 12) OVER timeline, 0)::DOUBLE - 1
           AS yoy_growth,
       (sum(chiffre_affaires) OVER (PARTITION BY region_admin, annee ORDER BY mois))::DECIMAL(20, 2)
           AS ytd_revenue
FROM filled WINDOW timeline AS (PARTITION BY region_admin ORDER BY annee, mois)
