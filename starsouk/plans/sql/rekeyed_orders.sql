-- The orders of accounts that deduplication by a valid email removed, with the surviving id.
WITH moves AS (
    SELECT id_client, arg_min(survivor_id_client, line_no) AS new_id_client
    FROM customer_survivors JOIN validate_customer_fields USING (line_no)
    WHERE email_valide GROUP BY ALL
)
SELECT id_commande, id_client AS old_id_client, new_id_client, montant_ligne
FROM fact_orders JOIN moves USING (id_client)
WHERE id_client <> '' AND new_id_client <> ''
  AND id_client NOT IN (SELECT id_client FROM dim_customer)
