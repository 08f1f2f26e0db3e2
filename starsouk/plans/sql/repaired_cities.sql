-- What adopting every unambiguous suggestion wins for each city.
WITH adopted AS (
    SELECT spelling, suggested_city AS city FROM suggest_city_matches WHERE n_candidates = 1
), gains AS (
    SELECT nom_ville_standard AS city FROM dim_region
    UNION ALL BY NAME
    SELECT city, 1 AS spellings FROM adopted
    UNION ALL BY NAME
    SELECT city, 1 AS orders, if(id_temps BETWEEN 20190101 AND 20301231, montant_ligne, 0) AS won
    FROM fact_orders JOIN adopted ON spelling = lower(ville_livraison) WHERE id_region = -1
    UNION ALL BY NAME
    SELECT city, 1 AS customers
    FROM dim_customer JOIN adopted ON spelling = lower(ville)
    WHERE ville NOT IN (SELECT nom_ville_standard FROM dim_region)
    UNION ALL BY NAME
    SELECT nom_ville_standard AS city, chiffre_affaires AS held FROM sales_by_region
)
SELECT city AS nom_ville_standard, count(spellings) AS n_spellings,
       count(orders) AS orders_repaired, count(customers) AS customers_repaired,
       coalesce(sum(held), 0)::DECIMAL(20, 2) AS revenue_before,
       (coalesce(sum(held), 0) + coalesce(sum(won), 0))::DECIMAL(20, 2) AS revenue_after
FROM gains GROUP BY city
