WITH history AS (
    SELECT run_identifier, entity_name, feed_code, rows_loaded_count,
           list(rows_loaded_count) OVER (
               PARTITION BY entity_name, feed_code ORDER BY run_identifier
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS earlier
    FROM load_run
    WHERE status_code = 'SUCCEEDED' AND rows_loaded_count IS NOT NULL
)
SELECT * EXCLUDE (earlier),
       list_sort(earlier)[3] AS usual_count,
       CASE WHEN 5 * rows_loaded_count::hugeint < 4 * usual_count::hugeint THEN 'DROP'
            WHEN 5 * rows_loaded_count::hugeint > 6 * usual_count::hugeint THEN 'SPIKE'
       END AS direction
FROM history
WHERE len(earlier) = 5 AND direction IS NOT NULL
