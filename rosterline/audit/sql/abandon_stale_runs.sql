WITH marked AS (
    SELECT *,
           status_code = 'RUNNING' AND started_at <= '2026-10-15 02:00:00' AS stale,
           status_code = 'RUNNING' AND NOT stale AS blocks_new_load
    FROM load_run
)
SELECT * EXCLUDE (stale) REPLACE (
    if(stale, TIMESTAMP '2026-10-15 06:00:00', finished_at) AS finished_at,
    if(stale, 'ABANDONED', status_code) AS status_code,
    if(stale, 'No completion recorded. Session terminated.', halt_reason) AS halt_reason)
FROM marked
