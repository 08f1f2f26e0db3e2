-- Every record of the catalogue extract, cleaned.
SELECT * EXCLUDE (file_id, record_no) FROM cleaned_catalog WHERE line_no IS NOT NULL
