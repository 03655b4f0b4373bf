-- Each log's scores under readable titles, or placeholders.
-- uses: log_last_summary
WITH entries AS (
    SELECT log_name, model, r2, rmse, false AS is_placeholder FROM log_last_summary
    UNION ALL
    SELECT log_name, unnest(['hibrido_diario', 'hibrido_mensal', 'hibrido_anual']), 0, 0, true
    FROM (SELECT log_name FROM run_log EXCEPT SELECT log_name FROM log_last_summary)
)
SELECT log_name, model,
    replace(array_to_string([
        CASE WHEN place > 1 AND regexp_matches(model[place - 1], '\pL')
            THEN lower(model[place]) ELSE upper(model[place]) END
        FOR place IN range(1, length(model) + 1)], ''), '_', ' ') AS title,
    r2, rmse, is_placeholder
FROM entries
