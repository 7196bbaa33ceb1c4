-- uses: covering_span
-- Every day from January 2025 to September 2026 on which a member is covered by a plan.
SELECT DISTINCT member_identifier, benefit_plan_identifier,
       unnest(range(greatest(first_day, DATE '2025-01-01'), least(until, DATE '2026-10-01'),
                    INTERVAL 1 DAY))::date AS day
FROM covering_span
