-- uses: covered_day, provider_assignment
WITH unassigned AS (
    SELECT DISTINCT member_identifier, day
    FROM covered_day c
    WHERE day BETWEEN '2025-09-01' AND '2026-08-31'
      AND NOT EXISTS (
          FROM provider_assignment p
          WHERE p.member_identifier = c.member_identifier AND provider_relationship = 'PCP'
            AND effective_date <= day AND day < coalesce(expiration_date, 'infinity')
            AND starts_with(supplier_location_identifier, 'Pseudo') IS NOT TRUE)
), stretch AS (
    SELECT *, day - (row_number() OVER (PARTITION BY member_identifier ORDER BY day))::int AS anchor
    FROM unassigned
)
SELECT member_identifier, min(day) AS gap_start, max(day) + 1 AS gap_end, count(*)::int AS gap_days
FROM stretch
GROUP BY member_identifier, anchor
