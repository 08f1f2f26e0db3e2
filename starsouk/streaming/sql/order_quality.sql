-- Rows received and rejected per day and rule.
SELECT received_at::DATE AS arrival_day, count(*) AS rows_in,
       count(*) FILTER (reason = 'duplicate') AS duplicates,
       count(*) FILTER (reason = 'bad_date') AS bad_dates,
       count(*) FILTER (reason = 'bad_quantity') AS bad_quantities,
       count(*) FILTER (reason = 'bad_price') AS bad_prices,
       count(*) FILTER (reason = 'out_of_range') AS out_of_range,
       count(*) FILTER (reason IS NULL) AS rows_out, @percent_of_rows(rejected) AS reject_pct
FROM (SELECT *, (reason IS NOT NULL)::INTEGER AS rejected FROM screened_orders) GROUP BY ALL
