-- uses: feed_population, load_ethnicity, provider_assignment
WITH pcp AS (FROM provider_assignment WHERE provider_relationship = 'PCP'), stage AS (
    SELECT feed_code,
           count(DISTINCT member_identifier) AS members,
           count(DISTINCT (member_identifier, benefit_plan_identifier, pub_start_date)) AS spans,
           count(DISTINCT (member_identifier, benefit_plan_identifier, pub_start_date,
                           ethnicity_code)) AS with_ethnicities,
           count(*) AS span_rows
    FROM feed_population
    LEFT JOIN load_ethnicity USING (member_identifier)
    LEFT JOIN pcp USING (member_identifier)
    GROUP BY feed_code
)
SELECT feed_code, members,
       spans - members AS further_spans,
       with_ethnicities - spans AS ethnicity_repeats,
       span_rows - with_ethnicities AS pcp_repeats,
       span_rows
FROM stage
