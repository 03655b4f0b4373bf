-- The scores in the last summary block of each log.
WITH lines AS (SELECT line_id, log_name, coalesce(line_text, '') AS text FROM run_log),
tail AS (
    SELECT * FROM lines
    QUALIFY line_id > max(line_id) FILTER (contains(text, '--- RESUMO FINAL DOS RESULTADOS ---'))
        OVER (PARTITION BY log_name)
),
block AS (
    SELECT *, string_split(text, '|') AS pieces FROM tail
    QUALIFY bool_and(contains(text, 'INFO') AND contains(text, '|'))
        OVER (PARTITION BY log_name ORDER BY line_id)
),
texts AS (
    SELECT log_name, line_id,
        regexp_extract(pieces[1], 'INFO -[\t-\r\x85\pZ]*([^\t-\r\x85\pZ]*)', 1) AS model,
        string_split(pieces[2], ':')[2] AS r2_text,
        string_split(string_split(pieces[3], ':')[2], 'sc/ha')[1] AS rmse_text
    FROM block
    WHERE len(pieces) = 3
),
parsed AS (
    SELECT *,
        try_cast(regexp_extract(r2_text,
            '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE) AS r2,
        try_cast(regexp_extract(rmse_text,
            '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE) AS rmse
    FROM texts
)
SELECT log_name, model, line_id, r2, rmse
FROM parsed
WHERE model <> ''
    AND (isfinite(r2) OR regexp_replace(r2_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') = 'nan')
    AND (isfinite(rmse) OR regexp_replace(rmse_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') = 'nan')
QUALIFY line_id = max(line_id) OVER (PARTITION BY log_name, model)
