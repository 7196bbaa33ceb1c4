-- uses: staged_span
WITH month AS (
    SELECT range::date AS month_start, (range + INTERVAL 1 MONTH)::date AS next_month
    FROM range(DATE '2016-01-01', DATE '2026-11-01', INTERVAL 1 MONTH)
), statement AS (
    SELECT s.*, (SELECT min(stated_at) FROM plan_selection_receipt r
                 WHERE r.member_plan_sel_hist_fact_key = s.member_plan_sel_hist_fact_key) AS known
    FROM staged_span s
    WHERE member_benefit_plan_start_date BETWEEN '1900-01-01' AND '2100-01-01'
), span AS (
    -- The span table of each month, once as it was published and once as it is now.
    SELECT member_identifier, benefit_plan_identifier, month_start, is_current,
           greatest(member_benefit_plan_start_date, month_start) AS first_day,
           least(max(end_day), next_month) AS until
    FROM statement, month, unnest([false, true]) sides(is_current)
    WHERE is_current OR known IS NULL OR known <= month_start
    GROUP BY member_identifier, benefit_plan_identifier, member_benefit_plan_start_date,
             month_start, next_month, is_current
), day AS (
    SELECT member_identifier, benefit_plan_identifier, month_start, moment,
           bool_or(NOT is_current) AS was_covered, bool_or(is_current) AS is_covered
    FROM (SELECT *, unnest(range(first_day, until, INTERVAL 1 DAY)) AS moment
          FROM span WHERE first_day < until)
    GROUP BY ALL
), tally AS (
    SELECT member_identifier, benefit_plan_identifier, month_start,
           count_if(was_covered)::int AS published_days,
           count_if(is_covered)::int AS current_days,
           count_if(NOT was_covered)::int AS days_added,
           count_if(NOT is_covered)::int AS days_removed
    FROM day
    GROUP BY ALL
)
SELECT member_identifier, benefit_plan_identifier, month_start,
       CASE 0 WHEN published_days THEN 'ADDED' WHEN current_days THEN 'REMOVED' ELSE 'ADJUSTED' END
           AS change_type,
       published_days, current_days, days_added, days_removed
FROM tally
WHERE days_added + days_removed > 0
