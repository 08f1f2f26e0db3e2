-- One normalized customer per email.
WITH kept AS (
    SELECT r.*, coalesce(@tidy(nom), 'Inconnu') AS last_name,
           coalesce(@tidy(prenom), 'Inconnu') AS first_name
    FROM raw_customers r JOIN customer_survivors s USING (line_no) WHERE s.kept
)
SELECT line_no, coalesce(id_client, '') AS id_client, last_name AS nom, first_name AS prenom,
       first_name || ' ' || last_name AS nom_complet, coalesce(email, '') AS email,
       v.email_valide, v.sexe, v.date_naissance, v.age, c.ville,
       coalesce(region_admin, 'Autre Maroc') AS region_admin,
       coalesce(zone_geo, 'Inconnue') AS zone_geo, 'Standard' AS segment, v.date_inscription,
       coalesce(canal_acquisition, '') AS canal_acquisition
FROM kept k
JOIN validate_customer_fields v USING (line_no)
JOIN harmonize_cities c ON c.source_name = 'customers' AND c.raw_value = coalesce(k.ville, '')
LEFT JOIN cities_by_name ON nom_ville_standard = c.ville
