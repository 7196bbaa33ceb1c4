-- uses: loaded_version
SELECT DISTINCT ON (1, 2, 3)
       trim(member_hcc_id, ' ') AS member_identifier,
       trim(member_provider_relationship, ' ')[:50] AS provider_relationship,
       member_provider_effective_date::date AS effective_date,
       if(member_provider_expiration_date BETWEEN '1900-01-01' AND '2100-01-01',
          member_provider_expiration_date::date, NULL) AS expiration_date,
       nullif(trim(supplier_location_hcc_id, ' '), '') AS supplier_location_identifier,
       nullif(trim(supplier_hcc_id, ' '), '') AS supplier_identifier,
       nullif(trim(supplier_network_hcc_id, ' '), '') AS supplier_network_identifier,
       auto_assigned[:1] AS auto_assigned_flag,
       provider_selection_reason_name[:50] AS selection_reason_name,
       member_history_fact_key AS source_member_version_key
FROM member_provider SEMI JOIN loaded_version USING (member_history_fact_key)
WHERE deleted_flag IS DISTINCT FROM 'Y'
  AND member_provider_current_flag = 'Y'
  AND member_provider_effective_date IS NOT NULL
ORDER BY member_provider_oid DESC
