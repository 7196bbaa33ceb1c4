-- uses: core_load
WITH reloaded AS (
    WITH report_day AS (SELECT DATE '2026-10-15' AS day) FROM {core_load given report_day}
), load_run(run_identifier, entity_name, rows_loaded_count, status_code) AS (
    SELECT 1, *, 'SUCCEEDED' FROM core_load UNION ALL SELECT 2, *, 'SUCCEEDED' FROM reloaded
)
SELECT entity_name, DATE '2026-10-01' AS reference_date, 'SUCCEEDED' AS status_code,
       rows_loaded_count, rows_previous_run_count, pct_change, rows_loaded_count AS rows_found
FROM {run_row_count_change given load_run}
WHERE run_identifier = 2 AND entity_name IN ('hcp', 'member', 'span')
