-- One standard city per lower-cased name, code or variant; the last one written wins.
SELECT alias, nom_ville_standard, origin
FROM (
    SELECT lower(nom_ville_standard) AS alias, nom_ville_standard, 'name' AS origin,
           NULL::BIGINT AS variant_line, line_no AS city_line
    FROM raw_cities
    UNION ALL
    SELECT lower(code_ville), nom_ville_standard, 'code', NULL, line_no FROM raw_cities
    UNION ALL
    SELECT v.variante, c.nom_ville_standard, 'variant', v.line_no, c.line_no
    FROM city_variants v JOIN raw_cities c ON contains(lower(c.nom_ville_standard), v.base_ville)
)
QUALIFY row_number() OVER (
    PARTITION BY alias ORDER BY variant_line DESC NULLS LAST, city_line DESC, origin = 'code' DESC
) = 1
