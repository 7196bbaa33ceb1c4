-- uses: span_record, load_other_insurance
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY member_identifier
        ORDER BY termination_date DESC NULLS FIRST, cob_policy_identifier DESC NULLS LAST) AS place
    FROM load_other_insurance
)
SELECT reference_date, feed_code, member_identifier, benefit_plan_identifier,
       member_benefit_plan_start_date,
       place::smallint AS carrier_sequence,
       'P' AS payer_responsibility_code,
       cob_policy_identifier::varchar AS cob_policy_identifier,
       '1' AS coordination_of_benefits_code,
       coverage_scope_code,
       effective_date AS cob_effective_date,
       termination_date AS cob_termination_date,
       carrier_name[:60] AS carrier_name,
       source_member_version_key
FROM span_record
JOIN numbered USING (member_identifier)
WHERE place <= 5
