-- The format and date of every text in the two date columns.
WITH typed AS (
    SELECT 'date_commande' AS column_name, date_commande AS raw_value, count(*) AS n_rows
    FROM order_text GROUP BY ALL
    UNION ALL
    SELECT 'date_livraison', date_livraison, count(*) FROM order_text GROUP BY ALL
), shaped AS (
    SELECT *, CASE
        WHEN contains(raw_value, '0000') THEN NULL
        WHEN regexp_full_match(raw_value, '\d{4}-\d\d?-\d\d?') THEN 1
        WHEN regexp_full_match(raw_value, '\d\d?/\d\d?/\d{4}') THEN 2
        WHEN regexp_full_match(raw_value, '[A-Za-z]{3} \d\d? \d{4}') THEN 3
        WHEN regexp_full_match(raw_value, '\d\d?-\d\d?-\d{4}') THEN 4
        WHEN regexp_full_match(raw_value, '\d{4}/\d\d?/\d\d?') THEN 5
    END AS shape, CASE shape
        WHEN 1 THEN try_strptime(raw_value, '%Y-%m-%d')
        WHEN 2 THEN try_strptime(raw_value, '%d/%m/%Y')
        WHEN 3 THEN try_strptime(raw_value, '%b %d %Y')
        WHEN 4 THEN try_strptime(raw_value, '%d-%m-%Y')
        WHEN 5 THEN try_strptime(raw_value, '%Y/%m/%d')
    END::DATE AS parsed_date
    FROM typed
)
SELECT column_name, raw_value, if(parsed_date IS NULL, NULL, shape) AS format_no,
       parsed_date, n_rows
FROM shaped
