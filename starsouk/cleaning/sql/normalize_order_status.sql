-- The controlled status of every typed one.
WITH typed AS (
    SELECT statut AS raw_value, @fold(statut) AS folded, count(*) AS n_rows
    FROM order_text GROUP BY ALL
)
SELECT raw_value,
       CASE
           WHEN folded IN ('ok', 'done', 'oui', '1', 'validated') THEN 'livree'
           WHEN folded = 'ko' THEN 'annulee'
           WHEN folded IN (
               'livree', 'en_cours', 'annulee', 'retournee', 'en_preparation', 'expedie'
           ) THEN folded
           ELSE 'inconnu'
       END AS statut,
       (statut = 'retournee')::SMALLINT AS a_retour, n_rows
FROM typed
