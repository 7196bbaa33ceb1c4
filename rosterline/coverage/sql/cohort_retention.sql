-- uses: continuous_coverage
WITH checkup AS (
    SELECT member_identifier, period_end AS first_end,
           date_trunc('month', period_start)::date AS cohort_month,
           months::int AS months_later,
           cohort_month + to_months(months_later) AS check_day
    FROM continuous_coverage, generate_series(1, 24) later(months)
    WHERE gap_days_before IS NULL AND check_day <= '2026-09-01'
)
SELECT cohort_month, months_later,
       count(*) AS cohort_members,
       count(period_start) AS covered_members,
       count(*) FILTER ((check_day < first_end) IS NOT FALSE) AS unbroken_members,
       covered_members / cohort_members AS retention
FROM checkup c
LEFT JOIN continuous_coverage p
       ON p.member_identifier = c.member_identifier
      AND period_start <= check_day AND check_day < coalesce(period_end, 'infinity')
GROUP BY cohort_month, months_later
