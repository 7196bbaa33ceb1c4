-- uses: load_address, load_language, load_ethnicity, load_identifier, load_contact
-- uses: load_provider, load_attribute, load_compliance_program, load_other_insurance
SELECT 'address' AS entity_name, member_identifier FROM load_address
UNION ALL SELECT 'language', member_identifier FROM load_language
UNION ALL SELECT 'ethnicity', member_identifier FROM load_ethnicity
UNION ALL SELECT 'identifier', member_identifier FROM load_identifier
UNION ALL SELECT 'contact', member_identifier FROM load_contact
UNION ALL SELECT 'provider', member_identifier FROM load_provider
UNION ALL SELECT 'attribute', member_identifier FROM load_attribute
UNION ALL SELECT 'compliance_program', member_identifier FROM load_compliance_program
UNION ALL SELECT 'other_insurance', member_identifier FROM load_other_insurance
