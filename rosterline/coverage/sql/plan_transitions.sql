-- uses: covering_span
WITH move AS (
    SELECT member_identifier, until, end_day,
           benefit_plan_identifier AS from_plan,
           lead(benefit_plan_identifier) OVER later AS to_plan,
           lead(first_day) OVER later AS next_start
    FROM covering_span
    WINDOW later AS (PARTITION BY member_identifier ORDER BY first_day, benefit_plan_identifier)
)
SELECT from_plan, to_plan,
       count(*) AS transitions,
       count(DISTINCT member_identifier) AS members,
       count(*) FILTER (until = next_start) AS seamless,
       count(*) FILTER (until > next_start) AS overlapping,
       count(*) FILTER (until < next_start) AS after_gap,
       avg(next_start - end_day) FILTER (until < next_start) AS mean_gap_days
FROM move
WHERE next_start IS NOT NULL
GROUP BY ALL
