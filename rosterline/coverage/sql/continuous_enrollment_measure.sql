-- uses: covered_day
WITH covered AS (
    SELECT DISTINCT member_identifier, day FROM covered_day WHERE year(day) = 2025
), fenced AS (
    FROM covered
    UNION
    SELECT member_identifier, unnest([DATE '2024-12-31', DATE '2026-01-01']) FROM covered
), stepped AS (
    SELECT *, day - lag(day) OVER (PARTITION BY member_identifier ORDER BY day) - 1 AS gap
    FROM fenced
)
SELECT member_identifier,
       (count(*) - 2)::int AS covered_days,
       (count(*) FILTER (gap > 0))::int AS gap_count,
       max(gap)::int AS longest_gap_days,
       bool_or(day = '2025-12-31') AND gap_count <= 1 AND longest_gap_days <= 45
           AS continuously_enrolled
FROM stepped
GROUP BY member_identifier
