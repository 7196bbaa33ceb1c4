-- uses: load_member
SELECT source_member_version_key AS member_history_fact_key FROM load_member
