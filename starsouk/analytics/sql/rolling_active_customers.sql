-- Distinct customers and revenue over trailing spans, for every day of trading.
SELECT d.date_complete,
       count(DISTINCT id_client) FILTER (f.date_complete = d.date_complete) AS active_1d,
       count(DISTINCT id_client) FILTER (f.date_complete > d.date_complete - 7) AS active_7d,
       count(DISTINCT id_client) AS active_30d,
       coalesce(sum(montant_ligne), 0)::DECIMAL(20, 2) AS revenue_30d
FROM dim_date d
LEFT JOIN dated_orders f ON f.date_complete BETWEEN d.date_complete - 29 AND d.date_complete
WHERE d.date_complete BETWEEN (SELECT min(date_complete) FROM dated_orders)
                          AND (SELECT max(date_complete) FROM dated_orders)
GROUP BY d.date_complete
