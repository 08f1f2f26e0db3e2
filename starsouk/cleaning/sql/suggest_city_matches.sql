-- The nearest city, at most two edits away, for every unmatched spelling.
WITH unmatched AS (
    SELECT @fold(raw_value) AS spelling, sum(n_rows)::BIGINT AS n_rows
    FROM harmonize_cities WHERE outcome = 'unmatched' AND @strip(raw_value) <> '' GROUP BY ALL
), compared AS (
    -- DuckDB's levenshtein counts bytes, so each pair is first respelled in one-byte letters.
    SELECT spelling, line_no, nom_ville_standard, lower(nom_ville_standard) AS name,
           list_distinct(string_split(spelling || name, '')) AS letters,
           array_to_string(letters, '') AS wide,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, len(letters) + 1)], '')
               AS narrow,
           levenshtein(translate(spelling, wide, narrow), translate(name, wide, narrow)) AS edits
    FROM unmatched JOIN raw_cities ON abs(length(spelling) - length(nom_ville_standard)) <= 2
), nearest AS (
    SELECT * FROM compared WHERE edits <= 2 QUALIFY edits = min(edits) OVER (PARTITION BY spelling)
)
SELECT spelling, n_rows, arg_min(nom_ville_standard, line_no) AS suggested_city,
       min(edits)::INTEGER AS distance, count(edits)::INTEGER AS n_candidates
FROM unmatched LEFT JOIN nearest USING (spelling) GROUP BY ALL
