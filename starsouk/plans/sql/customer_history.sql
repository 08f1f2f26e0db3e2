-- The customer versions after all updates. New ones are keyed in order of id and start.
WITH changes AS (
    SELECT sk_client, id_client, date_debut_validite AS since, ville, segment, email
    FROM first_accounts
    UNION ALL
    SELECT NULL, id_client, change_date,
           if(coalesce(ville, '') = '', 'Inconnue', coalesce(nom_ville_standard, @tidy(ville))),
           coalesce(nullif(@strip(segment), ''), 'Standard'), coalesce(email, '')
    FROM customer_updates LEFT JOIN city_alias_table ON alias = @fold(ville)
    WHERE id_client <> '' AND change_date > DATE '2026-04-30'
    QUALIFY row_number() OVER (PARTITION BY id_client, change_date ORDER BY update_id DESC) = 1
), marked AS (
    SELECT *, [ville, segment] IS DISTINCT FROM
              lag([ville, segment]) OVER (PARTITION BY id_client ORDER BY since) AS opens
    FROM changes
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY id_client ORDER BY since) AS version
    FROM marked
), versions AS (
    SELECT id_client, version, min(sk_client) AS old_key, ville, segment,
           arg_max(email, since) AS email, min(since) AS since
    FROM numbered GROUP BY ALL
)
SELECT coalesce(
           old_key,
           (SELECT count(*) FROM dim_customer)
           + row_number() OVER (PARTITION BY old_key IS NULL ORDER BY id_client, since)
       ) AS sk_client,
       id_client, version::SMALLINT AS version, ville, segment, email, since AS date_debut_validite,
       lead(since) OVER timeline AS date_fin_validite,
       lead(since) OVER timeline IS NULL AS est_courant
FROM versions WINDOW timeline AS (PARTITION BY id_client ORDER BY since)
