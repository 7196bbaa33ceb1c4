-- uses: load_member, load_identifier, load_address, home_address, load_contact
WITH client AS (
    SELECT member_identifier, arg_max(identification_number, effective_start_date) AS cin_identifier
    FROM load_identifier
    WHERE id_type_code = 'IT002'
    GROUP BY ALL
), mailing AS (
    FROM load_address WHERE address_type_name = 'Correspondence Override' AND address_type = ''
), phone AS (
    SELECT DISTINCT ON (member_identifier) *
    FROM load_contact
    ORDER BY list_position(['Home phone number', 'Mobile', 'Work Phone Number'], phone_type_name)
                 NULLS LAST,
             phone_type_name
)
SELECT member_identifier, cin_identifier,
       last_name[:60] AS last_name,
       first_name[:35] AS first_name,
       middle_name[:25] AS middle_name,
       name_prefix[:10] AS name_prefix,
       name_suffix[:10] AS name_suffix,
       birth_date, death_date, gender_code, native_american_alaskan_flag,
       home.address_line_1_text[:55] AS address_line_1_text,
       home.address_line_2_text[:55] AS address_line_2_text,
       home.city_name[:30] AS city_name,
       home.state_code,
       home.zip_code[:5] AS zip_code,
       home.county_2char_code AS county_code,
       mailing.address_line_1_text[:55] AS mailing_address_line_1_text,
       mailing.address_line_2_text[:55] AS mailing_address_line_2_text,
       mailing.city_name[:30] AS mailing_city_name,
       mailing.state_code AS mailing_state_code,
       mailing.zip_code[:5] AS mailing_zip_code,
       (phone_area_code || phone_number)[:20] AS phone_number,
       hcp_number, employment_status_code
FROM load_member
LEFT JOIN client USING (member_identifier)
LEFT JOIN home_address home USING (member_identifier)
LEFT JOIN mailing USING (member_identifier)
LEFT JOIN phone USING (member_identifier)
