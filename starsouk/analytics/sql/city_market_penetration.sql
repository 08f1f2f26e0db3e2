-- Each city's customers and revenue against its population.
WITH residents AS (
    SELECT ville AS nom_ville_standard, count(*) AS customers FROM dim_customer GROUP BY ALL
), sales AS (
    SELECT id_region, count(*) AS orders, sum(montant_ligne) AS revenue,
           count(*) FILTER (id_client <> '' AND EXISTS (
               SELECT 1 FROM dim_customer c
               WHERE c.id_client = f.id_client AND c.ville = f.ville_livraison
           )) AS by_residents
    FROM fact_orders f GROUP BY id_region
)
SELECT id_region, nom_ville_standard, population, coalesce(customers, 0) AS nb_clients,
       coalesce(orders, 0) AS nb_commandes, coalesce(by_residents, 0) AS resident_orders,
       coalesce(revenue, 0)::DECIMAL(20, 2) AS chiffre_affaires,
       if(population > 0, 1000 * nb_clients / population, NULL) AS clients_per_1000,
       if(population > 0, chiffre_affaires::DOUBLE / population, NULL) AS revenue_per_head
FROM dim_region LEFT JOIN residents USING (nom_ville_standard) LEFT JOIN sales USING (id_region)
