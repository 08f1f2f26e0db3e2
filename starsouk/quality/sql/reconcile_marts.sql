-- Per month, the revenue that each mart keeps and the revenue that it loses.
WITH flagged AS (
    SELECT (id_temps // 10000)::SMALLINT AS annee, (id_temps // 100 % 100)::SMALLINT AS mois,
           montant_ligne AS amount, if(annee BETWEEN 2019 AND 2030, amount, 0) AS dated,
           id_region <> -1 AS placed, id_produit IN (SELECT id_produit FROM dim_product) AS listed
    FROM fact_orders
)
SELECT annee, mois, sum(amount)::DECIMAL(20, 2) AS fact_revenue,
       sum(dated)::DECIMAL(20, 2) AS monthly_revenue,
       sum(if(placed, dated, 0))::DECIMAL(20, 2) AS region_revenue,
       sum(if(listed, dated, 0))::DECIMAL(20, 2) AS category_revenue,
       sum(amount - dated)::DECIMAL(20, 2) AS outside_calendar,
       sum(if(placed, 0, dated))::DECIMAL(20, 2) AS unknown_region,
       sum(if(listed, 0, dated))::DECIMAL(20, 2) AS unknown_product
FROM flagged GROUP BY ALL
