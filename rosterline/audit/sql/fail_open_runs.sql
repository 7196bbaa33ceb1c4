WITH marked AS (
    SELECT *, status_code = 'RUNNING' AND run_identifier >= (
        SELECT min(run_identifier) FROM load_run WHERE started_at >= '2026-09-01') AS fails
    FROM load_run
)
SELECT * EXCLUDE (fails) REPLACE (
    if(fails, TIMESTAMP '2026-10-15 06:00:00', finished_at) AS finished_at,
    if(fails, 'FAILED', status_code) AS status_code,
    if(fails, 'Source connection lost.', halt_reason) AS halt_reason)
FROM marked
