-- uses: load_member, load_span, load_identifier, load_provider, load_compliance_program
-- uses: load_other_insurance
WITH dated AS (
    SELECT entity_name, member_identifier, COLUMNS('_date$')
    FROM (
        SELECT 'member' AS entity_name, * FROM load_member
        UNION ALL BY NAME SELECT 'span' AS entity_name, * FROM load_span
        UNION ALL BY NAME SELECT 'identifier' AS entity_name, * FROM load_identifier
        UNION ALL BY NAME SELECT 'provider' AS entity_name, * FROM load_provider
        UNION ALL BY NAME SELECT 'compliance_program' AS entity_name, * FROM load_compliance_program
        UNION ALL BY NAME SELECT 'other_insurance' AS entity_name, * FROM load_other_insurance
    )
)
SELECT entity_name, column_name, sentinel_value,
       count(*) AS row_count,
       count(DISTINCT member_identifier) AS members
FROM (UNPIVOT dated ON COLUMNS('_date$') INTO NAME column_name VALUE sentinel_value)
WHERE sentinel_value < '1900-01-01' OR sentinel_value > '2100-01-01'
GROUP BY ALL
