-- uses: loaded_detail
SELECT DISTINCT ON (1, 2)
       member_identifier,
       trim(udt_attr_name, ' ')[:150] AS attribute_name,
       nullif(trim(udt_attr_value, ' '), '') AS attribute_value,
       udt_name[:20] AS attribute_source,
       member_history_fact_key AS source_member_version_key
FROM loaded_detail
WHERE detail_kind = 'UDT' AND trim(udt_attr_name, ' ') <> ''
ORDER BY detail_oid DESC
