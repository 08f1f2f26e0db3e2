-- One row per day from 2019 to 2030.
SELECT strftime(d, '%Y%m%d')::INTEGER AS id_temps, d::DATE AS date_complete,
       day(d)::SMALLINT AS jour, month(d)::SMALLINT AS mois, monthname(d) AS nom_mois,
       quarter(d)::SMALLINT AS trimestre, year(d)::SMALLINT AS annee, week(d)::SMALLINT AS semaine,
       isodow(d)::SMALLINT AS jour_semaine, dayname(d) AS nom_jour,
       (isodow(d) > 5)::SMALLINT AS est_weekend,
       (d BETWEEN '2023-03-22' AND '2023-04-20' OR d BETWEEN '2024-03-11' AND '2024-04-09'
        OR d BETWEEN '2025-03-01' AND '2025-03-29')::SMALLINT AS est_ramadan
FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS days(d)
