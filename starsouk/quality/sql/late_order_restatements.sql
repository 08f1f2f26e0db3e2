-- Each month's revenue by how many months late it arrived.
WITH arrivals AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           greatest(date_diff('month', order_date, received_at::DATE), 0)::INTEGER AS months_late,
           count(*) AS nb_commandes, sum(amount)::DECIMAL(20, 2) AS chiffre_affaires
    FROM screened_orders WHERE reason IS NULL AND year(order_date) BETWEEN 2019 AND 2030
    GROUP BY ALL
)
SELECT *, (sum(chiffre_affaires) OVER so_far)::DECIMAL(20, 2) AS revenue_known,
       (sum(chiffre_affaires) OVER so_far)::DOUBLE
           / nullif(sum(chiffre_affaires) OVER (PARTITION BY order_month), 0)::DOUBLE AS share_known
FROM arrivals WINDOW so_far AS (PARTITION BY order_month ORDER BY months_late)
