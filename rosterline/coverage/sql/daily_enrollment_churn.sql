-- uses: continuous_coverage, load_member
SELECT day::date AS calendar_date, hcp_number,
       count(*) FILTER (period_start <= day AND day < coalesce(period_end, 'infinity')) AS members,
       count(*) FILTER (period_start = day AND gap_days_before IS NULL) AS new_members,
       count(*) FILTER (period_start = day AND gap_days_before > 0) AS returning_members,
       count(*) FILTER (period_end = day) AS leaving_members
FROM load_member
LEFT JOIN continuous_coverage USING (member_identifier),
     generate_series(DATE '2025-09-01', DATE '2026-09-01', INTERVAL 1 DAY) calendar(day)
GROUP BY ALL
