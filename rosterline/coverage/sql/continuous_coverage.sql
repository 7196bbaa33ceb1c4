-- uses: covering_span
WITH opening AS (
    -- A period opens on a start day whose eve no span covers.
    SELECT DISTINCT member_identifier, first_day AS period_start
    FROM covering_span s
    WHERE NOT EXISTS (FROM covering_span o WHERE o.member_identifier = s.member_identifier
                      AND o.first_day < s.first_day AND o.until >= s.first_day)
), period AS (
    SELECT s.member_identifier, period_start,
           nullif(max(until), 'infinity') AS period_end,
           count(*) AS span_count,
           count(DISTINCT benefit_plan_identifier) AS plan_count
    FROM covering_span s
    ASOF JOIN opening o ON o.member_identifier = s.member_identifier AND first_day >= period_start
    GROUP BY 1, 2
)
SELECT *, (period_start - lag(period_end) OVER earlier)::int AS gap_days_before
FROM period
WINDOW earlier AS (PARTITION BY member_identifier ORDER BY period_start)
