-- uses: load_hcp, load_member, load_span, load_address, load_language, load_ethnicity
-- uses: load_identifier, load_contact, load_provider, load_attribute, load_compliance_program
-- uses: load_other_insurance, publish_spans
WITH checked(entity_name, row_key, days) AS (
    SELECT 'hcp', [hcp_number], []::date[] FROM load_hcp
    UNION ALL
    SELECT 'member', [member_identifier], [*COLUMNS('_date$')] FROM load_member
    UNION ALL
    SELECT 'span',
           [member_identifier, benefit_plan_identifier, member_benefit_plan_start_date::varchar],
           [*COLUMNS('_date$')]
    FROM load_span
    UNION ALL
    SELECT 'address', [member_identifier, address_type_name, address_type], [*COLUMNS('_date$')]
    FROM load_address
    UNION ALL
    SELECT 'language', [member_identifier, language_use, language_code], [] FROM load_language
    UNION ALL
    SELECT 'ethnicity', [member_identifier, ethnicity_code], [] FROM load_ethnicity
    UNION ALL
    SELECT 'identifier', [member_identifier, id_type_code, effective_start_date::varchar],
           [*COLUMNS('_date$')]
    FROM load_identifier
    UNION ALL
    SELECT 'contact', [member_identifier, phone_type_name], [] FROM load_contact
    UNION ALL
    SELECT 'provider', [member_identifier, provider_relationship, effective_date::varchar],
           [*COLUMNS('_date$')]
    FROM load_provider
    UNION ALL
    SELECT 'attribute', [member_identifier, attribute_name], [] FROM load_attribute
    UNION ALL
    SELECT 'compliance_program',
           [member_identifier, compliance_program_name, effective_date::varchar],
           [*COLUMNS('_date$')]
    FROM load_compliance_program
    UNION ALL
    SELECT 'other_insurance', [member_identifier, cob_policy_identifier::varchar],
           [*COLUMNS('_date$')]
    FROM load_other_insurance
    UNION ALL
    SELECT 'published_span',
           [member_identifier, benefit_plan_identifier, member_benefit_plan_start_date::varchar],
           [*COLUMNS('_date$')]
    FROM publish_spans
), classified AS (
    SELECT *,
           count(*) OVER (PARTITION BY entity_name, row_key) AS holders,
           CASE entity_name
               WHEN 'hcp' THEN false
               WHEN 'member' THEN row_key[1] IN (
                   SELECT member_identifier FROM load_member ANTI JOIN load_hcp USING (hcp_number)
                   WHERE hcp_number IS NOT NULL)
               ELSE row_key[1] IS NOT NULL
                    AND row_key[1] NOT IN (SELECT member_identifier FROM load_member) END AS orphan
    FROM checked
)
SELECT entity_name,
       count(row_key) AS total_rows,
       count(DISTINCT row_key) FILTER (holders > 1) AS duplicate_keys,
       count(*) FILTER (list_count(row_key) < len(row_key)) AS null_key_rows,
       count(*) FILTER (orphan) AS orphan_rows,
       count(*) FILTER (list_min(days) < '1900-01-01' OR list_max(days) > '2100-01-01')
           AS implausible_date_rows
FROM unnest(['hcp', 'member', 'span', 'address', 'language', 'ethnicity', 'identifier', 'contact',
             'provider', 'attribute', 'compliance_program', 'other_insurance', 'published_span'])
     entity(entity_name)
LEFT JOIN classified USING (entity_name)
GROUP BY ALL
