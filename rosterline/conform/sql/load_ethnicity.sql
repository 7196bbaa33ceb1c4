-- uses: loaded_detail
SELECT DISTINCT ON (1, 2)
       member_identifier,
       trim(ethnicity_code, ' ') AS ethnicity_code,
       ethnicity_name[:50] AS ethnicity_name,
       priority,
       member_history_fact_key AS source_member_version_key
FROM loaded_detail
WHERE detail_kind = 'ETHNICITY' AND trim(ethnicity_code, ' ') <> ''
ORDER BY priority NULLS FIRST, detail_oid DESC
