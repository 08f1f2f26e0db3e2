-- Yearly sales at four levels of geography.
WITH placed AS (
    SELECT f.*, coalesce(region_admin, 'Autre Maroc') AS region_admin,
           coalesce(province, 'Inconnue') AS province,
           coalesce(nom_ville_standard, 'Inconnue') AS nom_ville_standard
    FROM dated_orders f LEFT JOIN dim_region USING (id_region)
)
SELECT annee,
       CASE grouping(region_admin, province, nom_ville_standard)
           WHEN 0 THEN 'city' WHEN 1 THEN 'province' WHEN 3 THEN 'region' ELSE 'total'
       END AS geo_level,
       region_admin, province, nom_ville_standard, count(*) AS nb_commandes,
       count(DISTINCT id_client) AS nb_clients_actifs,
       sum(montant_ligne)::DECIMAL(20, 2) AS chiffre_affaires,
       @percent_of_rows(a_retour) AS taux_retour_pct
FROM placed GROUP BY annee, ROLLUP (region_admin, province, nom_ville_standard)
