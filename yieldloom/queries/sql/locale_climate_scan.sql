-- Typed rows of the full-year climate export.
WITH parsed AS (
    SELECT line_id,
        CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND f[1] >= '0001' THEN try_cast(f[1] AS DATE) END
            AS obs_date,
        lower(regexp_replace(f[2], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS municipality_key,
        try_cast(regexp_extract(replace(f[3], ',', '.'),
            '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE) AS rain,
        try_cast(regexp_extract(replace(f[4], ',', '.'),
            '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE) AS eto
    FROM (SELECT line_id, string_split(line_text, ';') AS f FROM climate_year_lines)
    WHERE len(f) IN (3, 4)
)
SELECT * FROM parsed WHERE obs_date IS NOT NULL AND municipality_key <> ''
