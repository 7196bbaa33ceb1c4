-- uses: probed_day
WITH later AS (
    WITH report_day AS (SELECT DATE '2026-10-15' AS day) FROM {probed_day given report_day}
)
SELECT source_table, column_name, day AS sentinel_value,
       count(*) FILTER (NOT is_new) AS old_rows,
       count(*) FILTER (is_new) AS new_rows,
       CASE WHEN old_rows = 0 THEN 'NEW' WHEN new_rows = 0 THEN 'GONE'
            ELSE ['DOWN', 'SAME', 'UP'][2 + sign(new_rows - old_rows)] END AS drift
FROM (SELECT *, false AS is_new FROM probed_day UNION ALL SELECT *, true FROM later)
WHERE day NOT BETWEEN '1900-01-02' AND '2099-12-31'
GROUP BY 1, 2, 3
