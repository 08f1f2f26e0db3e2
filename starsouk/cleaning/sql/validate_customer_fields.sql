-- Gender, dates, age and email validity of every customer row, as of the run date.
WITH parsed AS (
    SELECT line_no, @fold(sexe) AS gender, @strip(email) AS address,
           @iso_date(date_inscription) AS signed_up, @iso_date(date_naissance) AS born,
           DATE '2026-04-30' - born AS days_lived, days_lived BETWEEN 0 AND 43830 AS plausible
    FROM raw_customers
)
SELECT line_no,
       CASE
           WHEN gender IN ('h', 'm', '1', 'homme', 'male') THEN 'M'
           WHEN gender IN ('f', '0', '2', 'fe', 'femme', 'female') THEN 'F'
           ELSE 'Inconnu'
       END AS sexe,
       if(plausible, born, NULL) AS date_naissance,
       coalesce(NOT plausible, false) AS birth_implausible,
       if(plausible, round(days_lived / 365.25), NULL)::INTEGER AS age,
       signed_up AS date_inscription,
       coalesce(regexp_full_match(address, '[\pL\pN_.+-]+@[\pL\pN_-]+\.[A-Za-z]{2,}'), false)
           AS email_valide
FROM parsed
