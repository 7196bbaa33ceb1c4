-- uses: loaded_version
WITH child AS (
    SELECT source_table, member_history_fact_key, trim(member_hcc_id, ' ') AS own_id
    FROM (
        SELECT 'postal_address' AS source_table, member_history_fact_key, member_hcc_id,
               deleted_flag
        FROM postal_address
        WHERE supplier_loc_hist_fact_key IS NULL
        UNION ALL
        SELECT 'member_detail', member_history_fact_key, member_hcc_id, deleted_flag
        FROM member_detail
        UNION ALL
        SELECT 'member_other_id', member_history_fact_key, member_hcc_id, deleted_flag
        FROM member_other_id
        UNION ALL
        SELECT 'member_provider', member_history_fact_key, member_hcc_id, deleted_flag
        FROM member_provider
        UNION ALL
        SELECT 'compliance_program', member_history_fact_key, member_hcc_id, deleted_flag
        FROM compliance_program
    )
    WHERE deleted_flag IS DISTINCT FROM 'Y'
), version AS (
    SELECT DISTINCT member_history_fact_key AS version_key, trim(member_hcc_id, ' ') AS owner_id,
           version_key IN (FROM loaded_version) AS loaded
    FROM member_history
)
SELECT source_table,
       CASE WHEN member_history_fact_key IS NULL THEN 'NO_VERSION'
            WHEN version_key IS NULL THEN 'UNKNOWN_VERSION'
            WHEN own_id IS NULL THEN 'NO_MEMBER_ID'
            WHEN own_id IS DISTINCT FROM owner_id THEN 'OTHER_MEMBER'
            WHEN loaded THEN 'CURRENT'
            ELSE 'HISTORICAL' END AS link_state,
       count(*) AS row_count,
       count(DISTINCT own_id) AS members
FROM child
LEFT JOIN version ON version_key = member_history_fact_key
GROUP BY ALL
