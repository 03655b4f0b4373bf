-- Every harvest report with its figures parsed and its name stripped.
SELECT *, round_even(production * 1000 / 60 / nullif(area, 0), 2) AS yield_sc_ha
FROM (
    SELECT report_id, season, municipality, region,
        regexp_replace(municipality, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS name,
        try_cast(regexp_extract(replace(area, ',', '.'),
            '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE) AS area,
        try_cast(regexp_extract(replace(production, ',', '.'),
            '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE) AS production
    FROM harvest_reports
)
