-- uses: staged_span
SELECT member_identifier, benefit_plan_identifier, member_benefit_plan_start_date,
       max(end_day) AS member_benefit_plan_end_date,
       max(is_fullscope[:1]) AS full_scope_flag,
       max(is_soc[:1]) AS share_of_cost_flag,
       max(nullif(trim(member_terminate_reason_name, ' '), '')) AS terminate_reason_name,
       max(nullif(trim(disenroll_reason, ' '), '')) AS disenroll_reason,
       max(member_plan_sel_hist_fact_key) AS source_member_version_key
FROM staged_span
GROUP BY ALL
