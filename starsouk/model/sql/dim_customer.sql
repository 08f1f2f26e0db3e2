-- Version 1 of every cleaned customer.
SELECT row_number() OVER (ORDER BY date_inscription DESC NULLS LAST, line_no) AS sk_client,
       id_client, nom_complet, * EXCLUDE (line_no, id_client, nom_complet, date_naissance),
       DATE '2026-04-30' AS date_debut_validite, NULL::DATE AS date_fin_validite,
       true AS est_courant, 1::SMALLINT AS version
FROM clean_customers
