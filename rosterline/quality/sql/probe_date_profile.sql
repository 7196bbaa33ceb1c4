-- uses: probed_day
WITH classified AS (
    SELECT *, if(day BETWEEN '1900-01-01' AND '2100-01-01', day, NULL) AS real_day FROM probed_day
)
SELECT source_table, column_name,
       count(*) AS total_rows,
       count(*) - count(day) AS null_rows,
       count(real_day) AS real_rows,
       count(day) - count(real_day) AS sentinel_rows,
       min(real_day) AS earliest_real,
       max(real_day) AS latest_real
FROM classified
WHERE column_name IN ('member_plan_end_date', 'member_termination_date')
GROUP BY ALL
