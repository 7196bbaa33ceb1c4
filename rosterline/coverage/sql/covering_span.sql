-- uses: load_span
SELECT member_identifier, benefit_plan_identifier,
       member_benefit_plan_start_date AS first_day,
       if(member_benefit_plan_end_date <= '2100-01-01', member_benefit_plan_end_date, NULL)
           AS end_day,
       coalesce(end_day, 'infinity') AS until
FROM load_span
WHERE first_day BETWEEN '1900-01-01' AND '2100-01-01'
  AND (member_benefit_plan_end_date > first_day) IS NOT FALSE
