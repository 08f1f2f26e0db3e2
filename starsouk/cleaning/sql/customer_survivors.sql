-- For every customer row, the latest sign-up among the rows with its email.
WITH checked AS (
    SELECT line_no, coalesce(id_client, '') AS id_client, coalesce(@fold(email), '') AS email_norm,
           v.date_inscription
    FROM raw_customers JOIN validate_customer_fields v USING (line_no)
)
SELECT line_no, id_client, email_norm, row_number() OVER latest = 1 AS kept,
       first(line_no) OVER latest AS survivor_line_no,
       first(id_client) OVER latest AS survivor_id_client,
       count(*) OVER (PARTITION BY email_norm) AS group_size
FROM checked
WINDOW latest AS (PARTITION BY email_norm ORDER BY date_inscription DESC NULLS LAST, line_no)
