-- uses: load_member, home_address, load_attribute, covering_span, feed_population, report_day
WITH marked AS (FROM load_attribute WHERE upper(attribute_value) = 'TRUE')
SELECT member_identifier, member_status_code, hcp_number,
       county_2char_code AS county,
       death_date IS NOT NULL AS is_deceased,
       count(*) FILTER (attribute_name = 'Newborn') > 0 AS is_newborn,
       count(*) FILTER (attribute_name = 'Duplicate Invalid Record') > 0 AS is_duplicate
FROM load_member
SEMI JOIN (FROM covering_span, report_day WHERE first_day <= day AND day < until)
    USING (member_identifier)
ANTI JOIN feed_population USING (member_identifier)
LEFT JOIN home_address USING (member_identifier)
LEFT JOIN marked USING (member_identifier)
GROUP BY ALL
