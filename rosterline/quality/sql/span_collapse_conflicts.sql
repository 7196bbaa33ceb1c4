-- uses: staged_span
SELECT member_identifier, benefit_plan_identifier, member_benefit_plan_start_date,
       count(*) AS statements,
       count(DISTINCT [end_day]) AS distinct_ends,
       max(end_day) AS loaded_end_date,
       last(end_day ORDER BY member_plan_sel_hist_fact_key) AS newest_end_date,
       count(end_day) < count(*) AS open_lost,
       newest_end_date IS DISTINCT FROM loaded_end_date AS newest_overruled
FROM (SELECT DISTINCT * FROM staged_span)
GROUP BY 1, 2, 3
HAVING distinct_ends > 1
