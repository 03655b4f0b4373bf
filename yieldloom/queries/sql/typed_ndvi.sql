-- Every vegetation reading with its date parsed and its municipality recovered.
SELECT obs_date AS date_text, received_at,
    CASE WHEN regexp_full_match(obs_date, '\d{4}-\d\d-\d\d') AND obs_date >= '0001' THEN try_cast(obs_date AS DATE) END
        AS obs_date,
    CASE WHEN isfinite(ndvi) THEN round(ndvi, 4) END AS ndvi,
    regexp_replace(replace(label, '_', ' '), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS municipality
FROM (
    SELECT *, coalesce(nullif(regexp_extract(layer, 'unida_(.+?)_\d+_\d+', 1), ''), layer) AS label
    FROM ndvi_readings
)
