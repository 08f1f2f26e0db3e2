-- The standard name of every typed city.
SELECT source_name, raw_value,
       if(raw_value = '', 'Inconnue', coalesce(nom_ville_standard, @tidy(raw_value))) AS ville,
       CASE WHEN raw_value = '' THEN 'blank' WHEN alias IS NULL THEN 'unmatched' ELSE 'matched' END
           AS outcome,
       n_rows
FROM typed_cities LEFT JOIN city_alias_table ON alias = @fold(raw_value)
