-- The activity of each sign-up cohort, month by month.
WITH members AS (
    SELECT id_client, date_trunc('month', date_inscription)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', date_inscription)) AS cohort_size
    FROM first_accounts WHERE id_client <> '' AND date_inscription IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, date_complete)::INTEGER AS month_offset,
       cohort_size, count(DISTINCT id_client) AS nb_clients_actifs,
       count(DISTINCT id_client) / cohort_size AS retention,
       sum(montant_ligne)::DECIMAL(20, 2) AS chiffre_affaires
FROM members JOIN dated_orders USING (id_client) WHERE month_offset >= 0 GROUP BY 1, 2, 3
