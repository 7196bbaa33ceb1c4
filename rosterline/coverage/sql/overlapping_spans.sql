-- uses: covering_span
SELECT member_identifier,
       a.benefit_plan_identifier AS first_plan,
       a.first_day AS first_start_date,
       b.benefit_plan_identifier AS second_plan,
       b.first_day AS second_start_date,
       nullif(least(a.until, b.until), 'infinity') AS overlap_end_date,
       (overlap_end_date - b.first_day)::int AS overlap_days
FROM covering_span a
JOIN covering_span b USING (member_identifier)
WHERE (a.first_day, a.benefit_plan_identifier) < (b.first_day, b.benefit_plan_identifier)
  AND b.first_day < a.until
