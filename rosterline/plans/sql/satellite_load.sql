-- uses: satellite_member
SELECT entity_name,
       count(loaded.entity_name) AS rows_loaded,
       count(DISTINCT member_identifier) AS members
FROM unnest(['address', 'language', 'ethnicity', 'identifier', 'contact', 'provider', 'attribute',
             'compliance_program', 'other_insurance']) entity(entity_name)
LEFT JOIN satellite_member loaded USING (entity_name)
GROUP BY ALL
