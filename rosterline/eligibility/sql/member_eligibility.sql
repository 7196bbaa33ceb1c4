-- uses: active_feed, load_member, load_hcp, home_address, load_attribute, load_identifier
WITH marked AS (
    SELECT member_identifier, attribute_name
    FROM load_attribute
    WHERE upper(attribute_value) = 'TRUE'
), person AS (
    SELECT m.member_identifier, member_status_code, m.hcp_number, death_date, county_program_name,
           county_2char_code AS county,
           EXISTS (FROM marked a WHERE a.member_identifier = m.member_identifier
                   AND attribute_name = 'Newborn') AS newborn,
           EXISTS (FROM marked a WHERE a.member_identifier = m.member_identifier
                   AND attribute_name = 'Duplicate Invalid Record') AS duplicate,
           EXISTS (FROM load_identifier i WHERE i.member_identifier = m.member_identifier
                   AND id_type_code = 'IT011') AS extended
    FROM load_member m
    LEFT JOIN load_hcp USING (hcp_number)
    LEFT JOIN home_address USING (member_identifier)
)
SELECT feed_code, member_identifier,
       member_status_filter IS NULL
           OR list_contains(member_status_filter, member_status_code) IS TRUE AS status_ok,
       county_filter IS NULL OR list_contains(county_filter, county) IS TRUE AS county_ok,
       list_contains(exclude_hcp_list, hcp_number) IS NOT TRUE AS hcp_ok,
       NOT (exclude_deceased AND death_date IS NOT NULL) AS deceased_ok,
       NOT (exclude_newborn AND newborn) AS newborn_ok,
       NOT (exclude_duplicate AND duplicate) AS duplicate_ok,
       extended OR NOT require_cin_extended AS cin_extended_ok,
       (exclude_wellrec_only AND contains(county_program_name, 'Wellness and Recovery')) IS NOT TRUE
           OR list_contains(wellrec_county_exception, county) IS TRUE AS wellrec_only_ok,
       status_ok AND county_ok AND hcp_ok AND deceased_ok AND newborn_ok AND duplicate_ok
           AND cin_extended_ok AND wellrec_only_ok AS eligible
FROM active_feed, person
