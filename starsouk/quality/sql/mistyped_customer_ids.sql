-- Orphan customer ids that, trimmed and lower-cased, are a known customer's.
SELECT o.id_client, nb_commandes, chiffre_affaires, min(c.id_client) AS suggested_id_client,
       count(*) AS n_candidates
FROM orphan_customer_keys o JOIN first_accounts c ON @fold(c.id_client) = @fold(o.id_client)
WHERE @fold(o.id_client) <> '' GROUP BY ALL
