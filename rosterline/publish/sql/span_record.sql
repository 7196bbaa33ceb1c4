-- uses: feed_population, published_feed, reference_day, load_ethnicity, load_provider
SELECT reference_date, feed_code, member_identifier, benefit_plan_identifier,
       pub_start_date AS member_benefit_plan_start_date,
       pub_end_date, file_type, full_scope_flag, share_of_cost_flag, direct_member_flag,
       wellrec_scope, feed_population.source_member_version_key AS span_row_key, ethnicity_code, pcp
FROM feed_population
JOIN published_feed USING (feed_code)
LEFT JOIN load_ethnicity USING (member_identifier)
LEFT JOIN (FROM load_provider WHERE provider_relationship = 'PCP') pcp USING (member_identifier),
     reference_day
