-- The required columns that each bulletin lacks.
-- uses: bulletin_lines
SELECT file_id, file_name,
    coalesce(array_to_string([name FOR name IN ['PRODUCAO', 'AREA TOTAL', 'Município', 'SAFRA', 'REGIAO']
        IF NOT list_contains(fields, name)], ','), '') AS missing_columns,
    missing_columns = '' AS accepted
FROM harvest_files JOIN bulletin_lines USING (file_id)
WHERE record_no = 0
