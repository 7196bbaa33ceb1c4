-- uses: covered_day, load_member
SELECT date_trunc('month', day)::date AS month_start,
       ['PLAN', 'HCP', NULL, 'TOTAL'][1 + grouping(hcp_number, benefit_plan_identifier)] AS level,
       hcp_number, benefit_plan_identifier,
       count(DISTINCT member_identifier) AS members,
       count(DISTINCT (member_identifier, day)) AS member_days
FROM covered_day
JOIN load_member USING (member_identifier)
GROUP BY month_start, ROLLUP (hcp_number, benefit_plan_identifier)
