-- The fields of each bulletin's header, numbered 0, and of its non-empty lines.
WITH lines AS (
    SELECT file_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (
        SELECT file_id,
            regexp_split_to_array(regexp_replace(coalesce(body, ''), '^\x{FEFF}', ''), '\r?\n') AS texts
        FROM harvest_files
    )
)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INT AS record_no,
    [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM lines
WHERE line_no = 1 OR line <> ''
