-- uses: loaded_version, load_hcp, staged_language, current_language_entry
WITH miss AS (
    SELECT 'COUNTY' AS xwalk_name, trim(m.hcp_number, ' ') AS code, 'UNKNOWN' AS cause,
           member_hcc_id
    FROM member_history m
    SEMI JOIN loaded_version USING (member_history_fact_key)
    ANTI JOIN load_hcp known ON known.hcp_number = trim(m.hcp_number, ' ')
    UNION ALL
    SELECT 'LANGUAGE', trim(language_domain_code, ' '),
           if(trim(language_domain_code, ' ') IN (
               SELECT trim(lang_hrp_code, ' ') FROM code_xwalk WHERE xwalk_name = 'LANGUAGE'),
              'EXPIRED', 'UNKNOWN'),
           member_hcc_id
    FROM staged_language
    ANTI JOIN current_language_entry ON trim(lang_hrp_code, ' ') = trim(language_domain_code, ' ')
)
SELECT xwalk_name, code, cause, count(DISTINCT trim(member_hcc_id, ' ')) AS members
FROM miss
WHERE code <> ''
GROUP BY ALL
