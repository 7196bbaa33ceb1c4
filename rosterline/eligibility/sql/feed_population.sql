-- uses: member_eligibility, span_eligibility, provider_eligibility, load_compliance_program
WITH paired AS (
    SELECT feed_code, member_identifier, benefit_plan_identifier,
           if(eligibility_date_source = 'PLAN', member_benefit_plan_start_date,
              source_effective_date) AS pub_start_date,
           if(eligibility_date_source = 'PLAN', member_benefit_plan_end_date,
              source_expiration_date) AS pub_end_date,
           member_benefit_plan_start_date, member_benefit_plan_end_date,
           full_scope_flag, share_of_cost_flag, direct_member_flag,
           source_member_version_key AS span_row_key, span_policy, pcp_effective_date
    FROM (FROM member_eligibility WHERE eligible)
    JOIN (FROM span_eligibility WHERE eligible) USING (feed_code, member_identifier)
    JOIN (FROM provider_eligibility WHERE eligible) USING (feed_code, member_identifier)
    JOIN load_span
        USING (member_identifier, benefit_plan_identifier, member_benefit_plan_start_date)
    JOIN active_feed USING (feed_code)
), record AS (
    SELECT DISTINCT ON (feed_code, member_identifier, benefit_plan_identifier, pub_start_date) *
    FROM paired
    ORDER BY member_benefit_plan_start_date DESC, pcp_effective_date DESC
), kept AS (
    FROM record
    QUALIFY span_policy IS DISTINCT FROM 'MOST_RECENT_SPAN' OR row_number() OVER (
        PARTITION BY feed_code, member_identifier
        ORDER BY member_benefit_plan_start_date DESC, benefit_plan_identifier,
                 pub_start_date DESC) = 1
)
SELECT kept.* EXCLUDE (span_row_key, span_policy, pcp_effective_date),
       CASE WHEN contains(county_program_name, 'Wellness and Recovery') THEN 'ONLY'
            WHEN member_identifier IN (
                SELECT member_identifier FROM load_compliance_program
                WHERE contains(compliance_program_name, 'Wellness and Recovery')) THEN 'BOTH'
            ELSE 'NONE' END AS wellrec_scope,
       span_row_key AS source_member_version_key
FROM kept
JOIN load_member USING (member_identifier)
LEFT JOIN load_hcp USING (hcp_number)
