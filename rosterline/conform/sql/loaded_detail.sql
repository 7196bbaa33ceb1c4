-- uses: loaded_version
SELECT trim(member_hcc_id, ' ') AS member_identifier, *
FROM member_detail SEMI JOIN loaded_version USING (member_history_fact_key)
WHERE deleted_flag IS DISTINCT FROM 'Y'
