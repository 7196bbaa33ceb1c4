-- uses: load_member, carrier_directory, report_day
WITH latest AS (
    SELECT DISTINCT ON (trim(member_hcc_id, ' '), cob_policy_key) o.*
    FROM other_insurance o, report_day
    WHERE deleted_flag IS DISTINCT FROM 'Y'
      AND coalesce(version_eff_date <= day, true) AND coalesce(version_exp_date > day, true)
      AND other_insurance_company_name IS NOT NULL
      AND trim(member_hcc_id, ' ') IN (SELECT member_identifier FROM load_member)
    ORDER BY effective_date DESC NULLS LAST, member_other_insurance_oid DESC
)
SELECT trim(member_hcc_id, ' ') AS member_identifier,
       cob_policy_key AS cob_policy_identifier,
       1::smallint AS cob_span_sequence,
       carrier_name, carrier_code, coverage_scope_code,
       cob_policy_id_alias[:300] AS policy_alias_identifier,
       nullif(trim(plan_id, ' '), '') AS plan_identifier,
       nullif(trim(plan_name, ' '), '') AS plan_name,
       nullif(trim(benefit_plan_type_code, ' '), '') AS benefit_plan_type_code,
       other_ins_priority_code[:2] AS priority_code,
       is_primary[:1] AS primary_payer_flag,
       is_secondary[:1] AS secondary_payer_flag,
       if(effective_date BETWEEN '1900-01-01' AND '2100-01-01', effective_date::date, NULL)
           AS effective_date,
       if(termination_date BETWEEN '1900-01-01' AND '2100-01-01', termination_date::date, NULL)
           AS termination_date,
       subscriber_name[:200] AS subscriber_name,
       subscriber_dob::date AS subscriber_birth_date,
       subscriber_gender_code[:1] AS subscriber_gender_code,
       NULL::bigint AS source_member_version_key
FROM latest
JOIN carrier_directory ON company_name = other_insurance_company_name
