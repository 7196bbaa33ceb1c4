-- uses: staged_member
WITH trial AS (
    FROM staged_member ORDER BY member_identifier, member_history_fact_key LIMIT 1000
), member AS (
    WITH staged_member AS (FROM trial) FROM {load_member given staged_member}
), span AS (
    WITH load_member AS (FROM member) FROM {load_span given load_member}
)
SELECT member_identifier, member.source_member_version_key,
       count(benefit_plan_identifier) AS span_count
FROM member
LEFT JOIN span USING (member_identifier)
GROUP BY ALL
