-- uses: load_span, member_version, load_hcp, load_member
SELECT DISTINCT ON (1, 2, 3)
       s.member_identifier, benefit_plan_identifier, member_benefit_plan_start_date,
       member_history_fact_key AS version_key,
       member_status[:1] AS member_status_code,
       known.hcp_number,
       if(version_key IS NULL, NULL, known.hcp_number IS DISTINCT FROM today.hcp_number)
           AS hcp_changed
FROM load_span s
JOIN load_member today USING (member_identifier)
LEFT JOIN member_version v
       ON v.member_identifier = s.member_identifier
      AND holds_from <= member_benefit_plan_start_date
      AND member_benefit_plan_start_date < holds_until
LEFT JOIN load_hcp known ON known.hcp_number = trim(v.hcp_number, ' ')
ORDER BY member_effective_date::date DESC NULLS LAST, member_history_fact_key DESC
