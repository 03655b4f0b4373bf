-- Every line of the full-year climate exports, read by its file's header.
WITH split AS (
    SELECT line_id, file_name,
        string_split(coalesce(line_text, ''), ';') AS f,
        string_split(regexp_replace(first_value(coalesce(line_text, '')) OVER file, '^\x{FEFF}', ''), ';') AS header
    FROM climate_year_lines
    WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
    QUALIFY row_number() OVER file > 1
), named AS (
    SELECT *, f[list_position(header, 'Data')] AS day,
        lower(regexp_replace(f[list_position(header, 'Municipio')], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
            AS name,
        list_transform([f[list_position(header, 'Chuva (mm)')], f[list_position(header, 'ETo (mm/d)')]],
            lambda field: try_cast(regexp_extract(replace(field, ',', '.'),
                '^[\t-\r\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE)) AS numbers
    FROM split
), judged AS (
    SELECT *, CASE
        WHEN NOT list_has_all(header, ['Data', 'Municipio', 'Chuva (mm)']) THEN 'bad_header'
        WHEN len(f) <> len(header) THEN 'bad_fields'
        WHEN NOT regexp_full_match(day, '\d{4}-\d\d-\d\d') OR day < '0001' OR try_cast(day AS DATE) IS NULL
            THEN 'bad_date'
        WHEN name = '' THEN 'no_name'
        ELSE 'kept' END AS outcome
    FROM named
)
SELECT line_id, file_name, list_contains(header, 'ETo (mm/d)') AS has_eto, outcome,
    CASE WHEN outcome = 'kept' THEN try_cast(day AS DATE) END AS obs_date,
    CASE WHEN outcome = 'kept' THEN name END AS municipality_key,
    CASE WHEN outcome = 'kept' THEN numbers[1] END AS rain,
    CASE WHEN outcome = 'kept' THEN numbers[2] END AS eto
FROM judged
