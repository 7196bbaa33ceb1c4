-- uses: load_member, loaded_version, report_day
WITH member AS (SELECT member_identifier FROM load_member), probed AS (
    SELECT 'member_history' AS source_table, deleted_flag,
           MAP {'member_birth_date': member_birth_date,
                'member_death_date': member_death_date,
                'member_effective_date': member_effective_date,
                'member_termination_date': member_termination_date} AS moments
    FROM member_history, report_day
    WHERE (version_eff_date <= day AND day < version_exp_date) IS NOT FALSE
    UNION ALL
    SELECT 'plan_selection', deleted_flag,
           MAP {'member_plan_start_date': member_plan_start_date,
                'member_plan_end_date': member_plan_end_date}
    FROM plan_selection
    WHERE trim(member_hcc_id, ' ') IN (FROM member)
    UNION ALL
    SELECT 'other_insurance', deleted_flag,
           MAP {'effective_date': effective_date, 'termination_date': termination_date}
    FROM other_insurance, report_day
    WHERE trim(member_hcc_id, ' ') IN (FROM member)
      AND (version_eff_date <= day AND day < version_exp_date) IS NOT FALSE
    UNION ALL
    SELECT * EXCLUDE (member_history_fact_key)
    FROM (
        SELECT 'postal_address', deleted_flag, member_history_fact_key,
               MAP {'eff_date': eff_date, 'end_date': end_date}
        FROM postal_address
        UNION ALL
        SELECT 'member_other_id', deleted_flag, member_history_fact_key,
               MAP {'effective_start_date': effective_start_date,
                    'effective_end_date': effective_end_date}
        FROM member_other_id
        WHERE starts_with(id_type_code, 'IT')
        UNION ALL
        SELECT 'member_provider', deleted_flag, member_history_fact_key,
               MAP {'member_provider_effective_date': member_provider_effective_date,
                    'member_provider_expiration_date': member_provider_expiration_date}
        FROM member_provider
        WHERE member_provider_current_flag = 'Y'
        UNION ALL
        SELECT 'compliance_program', deleted_flag, member_history_fact_key,
               MAP {'member_compl_prog_eff_date': member_compl_prog_eff_date,
                    'member_compl_prog_term_date': member_compl_prog_term_date}
        FROM compliance_program
        WHERE member_compl_prog_current_flag = 'Y'
    ) SEMI JOIN loaded_version USING (member_history_fact_key)
)
SELECT source_table,
       unnest(map_keys(moments)) AS column_name,
       unnest(map_values(moments))::date AS day
FROM probed
WHERE deleted_flag IS DISTINCT FROM 'Y'
