-- uses: provider_assignment, supplier_directory, practice_address
WITH miss AS (
    SELECT 'SUPPLIER' AS record_kind, supplier_identifier AS code, member_identifier
    FROM provider_assignment ANTI JOIN supplier_directory USING (supplier_identifier)
    UNION ALL
    SELECT 'LOCATION', supplier_location_identifier, member_identifier
    FROM provider_assignment ANTI JOIN practice_address USING (supplier_location_identifier)
    WHERE NOT starts_with(supplier_location_identifier, 'Pseudo')
), recorded AS (
    SELECT DISTINCT record_kind,
           trim(if(record_kind = 'SUPPLIER', supplier_hcc_id, supplier_location_hcc_id), ' ')
               AS code,
           'EXPIRED' AS finding
    FROM supplier_history
    WHERE deleted_flag IS DISTINCT FROM 'Y'
)
SELECT record_kind, code,
       coalesce(finding, 'UNKNOWN') AS cause,
       count(DISTINCT member_identifier) AS members
FROM miss
LEFT JOIN recorded USING (record_kind, code)
WHERE code IS NOT NULL
GROUP BY ALL
