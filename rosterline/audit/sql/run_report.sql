-- uses: run_row_count_change
SELECT run_identifier, r.entity_name, started_at, finished_at,
       date_diff('second', date_trunc('second', started_at), date_trunc('second', finished_at))
           AS seconds,
       r.rows_loaded_count, c.rows_previous_run_count, c.pct_change, status_code, halt_reason,
       run_identifier > max(run_identifier) OVER () - 4 AS is_recent
FROM load_run r
LEFT JOIN run_row_count_change c USING (run_identifier)
