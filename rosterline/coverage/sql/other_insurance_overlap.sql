-- uses: load_other_insurance, continuous_coverage, report_day
WITH shared AS (
    SELECT member_identifier, cob_policy_identifier, carrier_name, primary_payer_flag,
           greatest(period_start, effective_date) AS first_day,
           least(period_end - 1, termination_date, day - 1) AS last_day
    FROM load_other_insurance JOIN continuous_coverage USING (member_identifier), report_day
)
SELECT * EXCLUDE (first_day, last_day),
       sum(last_day - first_day + 1)::int AS shared_days,
       min(first_day) AS first_shared_date,
       max(last_day) AS last_shared_date
FROM shared
WHERE first_day <= last_day
GROUP BY ALL
