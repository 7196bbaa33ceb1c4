-- uses: loaded_version
SELECT DISTINCT ON (1, 2, 3)
       trim(member_hcc_id, ' ') AS member_identifier,
       trim(program_name, ' ')[:255] AS compliance_program_name,
       member_compl_prog_eff_date::date AS effective_date,
       if(member_compl_prog_term_date BETWEEN '1900-01-01' AND '2100-01-01',
          member_compl_prog_term_date::date, NULL) AS termination_date,
       CASE WHEN trim(priority, ' ') = '' THEN 0
            WHEN regexp_full_match(priority, ' *[+-]?[0-9]+ *') THEN try_cast(priority AS int)
       END AS priority,
       nullif(trim(compliance_code, ' '), '') AS compliance_code,
       nullif(trim(compl_prog_status, ' '), '') AS status_code,
       'Y' AS current_flag,
       member_history_fact_key AS source_member_version_key
FROM compliance_program SEMI JOIN loaded_version USING (member_history_fact_key)
WHERE deleted_flag IS DISTINCT FROM 'Y'
  AND member_compl_prog_current_flag = 'Y'
  AND member_compl_prog_eff_date IS NOT NULL
ORDER BY compliance_program_oid DESC
