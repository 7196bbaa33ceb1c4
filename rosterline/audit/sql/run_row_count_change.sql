WITH success AS (
    SELECT run_identifier, entity_name, rows_loaded_count,
           lag(rows_loaded_count) OVER (PARTITION BY entity_name ORDER BY run_identifier)
               AS rows_previous_run_count
    FROM load_run
    WHERE status_code = 'SUCCEEDED'
), scaled AS (
    SELECT *,
           nullif(rows_previous_run_count, 0)::hugeint AS base,
           1000000 * (rows_loaded_count - base) AS growth,
           sign(growth) * sign(base) * ((2 * abs(growth) + abs(base)) // (2 * abs(base))) AS units
    FROM success
)
SELECT run_identifier, entity_name, rows_loaded_count, rows_previous_run_count,
       try_cast(units::decimal(30, 0) * 0.0001 AS decimal(18, 4)) AS pct_change
FROM scaled
