-- The cities, numbered in file order.
SELECT row_number() OVER (ORDER BY line_no)::INTEGER AS id_region,
       code_ville, nom_ville_standard, province, region_admin, zone_geo,
       coalesce(try_cast(trunc(@number(population)) AS INTEGER), 0) AS population,
       coalesce(try_cast(trunc(@number(code_postal)) AS INTEGER), 0) AS code_postal
FROM raw_cities
