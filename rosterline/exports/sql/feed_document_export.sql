-- uses: span_record, member_outbound_profile, publish_languages, publish_other_insurance
WITH spans AS (
    SELECT member_identifier,
           count(*)::int AS span_count,
           string_agg(benefit_plan_identifier, '|'
               ORDER BY member_benefit_plan_start_date NULLS FIRST, benefit_plan_identifier)
               AS plans
    FROM (SELECT DISTINCT member_identifier, benefit_plan_identifier,
                          member_benefit_plan_start_date, pub_end_date
          FROM span_record)
    GROUP BY member_identifier
)
SELECT member_identifier, cin_identifier, last_name, span_count,
       (SELECT count(DISTINCT (language_use_indicator, language_code))::int
        FROM publish_languages l WHERE l.member_identifier = spans.member_identifier)
            AS language_count,
       (SELECT count(DISTINCT carrier_sequence)::int
        FROM publish_other_insurance i WHERE i.member_identifier = spans.member_identifier)
           AS policy_count,
       plans
FROM spans
JOIN member_outbound_profile USING (member_identifier)
