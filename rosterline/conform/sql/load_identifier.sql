-- uses: loaded_version
SELECT DISTINCT ON (1, 2, 3)
       trim(member_hcc_id, ' ') AS member_identifier,
       trim(id_type_code, ' ') AS id_type_code,
       effective_start_date::date AS effective_start_date,
       id_type_name[:50] AS id_type_name,
       trim(identification_number, ' ') AS identification_number,
       if(effective_end_date BETWEEN '1900-01-01' AND '2100-01-01', effective_end_date::date, NULL)
           AS effective_end_date,
       nullif(trim(state_code, ' '), '') AS state_code,
       nullif(trim(country_code, ' '), '') AS country_code,
       member_history_fact_key AS source_member_version_key
FROM member_other_id SEMI JOIN loaded_version USING (member_history_fact_key)
WHERE deleted_flag IS DISTINCT FROM 'Y'
  AND starts_with(id_type_code, 'IT')
  AND effective_start_date IS NOT NULL
  AND trim(identification_number, ' ') <> ''
ORDER BY member_other_id_oid DESC
