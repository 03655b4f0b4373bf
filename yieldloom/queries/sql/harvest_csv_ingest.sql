-- The valid records of the accepted bulletins.
-- uses: bulletin_lines, harvest_header_check
WITH records AS (
    SELECT file_id, line.record_no,
        nullif(line.fields[list_position(head.fields, 'Município')], '') AS municipality,
        nullif(line.fields[list_position(head.fields, 'SAFRA')], '') AS season,
        nullif(line.fields[list_position(head.fields, 'REGIAO')], '') AS region,
        nullif(line.fields[list_position(head.fields, 'AREA TOTAL')], '') AS area,
        nullif(line.fields[list_position(head.fields, 'PRODUCAO')], '') AS production
    FROM bulletin_lines line JOIN bulletin_lines head USING (file_id) JOIN harvest_header_check USING (file_id)
    WHERE accepted AND head.record_no = 0 AND line.record_no > 0 AND len(line.fields) = len(head.fields)
),
parsed AS (
    SELECT file_id, record_no,
        regexp_replace(municipality, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS municipality,
        season, region,
        try_cast(regexp_extract(replace(area, ',', '.'),
            '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE) AS area,
        try_cast(regexp_extract(replace(production, ',', '.'),
            '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE) AS production
    FROM records
)
SELECT *, round_even(production * 1000 / 60 / nullif(area, 0), 2) AS yield_sc_ha
FROM parsed
WHERE area > 0 AND production IS NOT NULL
