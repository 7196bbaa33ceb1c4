-- uses: continuous_coverage, load_member, report_day
WITH posthumous AS (
    SELECT member_identifier, death_date,
           greatest(period_start, death_date + 1) AS first_day,
           least(period_end, day) - 1 AS last_day
    FROM continuous_coverage JOIN load_member USING (member_identifier), report_day
    WHERE death_date BETWEEN '1900-01-01' AND '2100-01-01'
)
SELECT member_identifier, death_date,
       sum(last_day - first_day + 1)::bigint AS covered_days,
       min(first_day) AS first_covered_date,
       max(last_day) AS last_covered_date
FROM posthumous
WHERE first_day <= last_day
GROUP BY ALL
