-- Every raw order row with its parsed measures and the first rule that it fails.
WITH parsed AS (
    SELECT o.*, min(line_no) OVER (PARTITION BY id_commande) AS first_line_no,
           d.parsed_date AS order_date,
           @number(quantite) AS quantity, @number(prix_unitaire) AS unit_price
    FROM order_text o
    JOIN parse_order_dates d ON d.column_name = 'date_commande' AND d.raw_value = o.date_commande
), priced AS (
    SELECT *, quantity::DECIMAL(38, 6) * unit_price AS exact,
           -- A tie after an even cent is rounded down.
           (round(exact, 2) - if(exact % 0.02 = 0.005, 0.01, 0))::DECIMAL(26, 2) AS amount
    FROM parsed
)
SELECT *, CASE
    WHEN line_no > first_line_no THEN 'duplicate'
    WHEN order_date IS NULL THEN 'bad_date'
    WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
    WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price'
    WHEN round(quantity) > 2147483647 OR greatest(round(unit_price, 2), amount) >= 100000000
        THEN 'out_of_range'
END AS reason
FROM priced
