-- uses: span_record, member_outbound_profile, publish_other_insurance
WITH carriers AS (
    SELECT feed_code, member_identifier, benefit_plan_identifier, member_benefit_plan_start_date,
           count(*)::int AS cob_carrier_count
    FROM publish_other_insurance
    GROUP BY ALL
)
SELECT reference_date, feed_code, member_identifier, benefit_plan_identifier,
       member_benefit_plan_start_date,
       pub_end_date - 1 AS member_benefit_plan_end_date,
       'A' AS member_status_code,
       NULL::varchar AS medicare_status_code,
       if(file_type = 'FULL', '030', NULL) AS maintenance_type_code,
       cin_identifier,
       NULL::varchar AS aid_code,
       NULL::varchar AS afs_format_code,
       last_name, first_name, middle_name, name_prefix, name_suffix,
       birth_date, death_date, gender_code,
       ethnicity_code[:10] AS primary_ethnicity_code,
       native_american_alaskan_flag,
       address_line_1_text, address_line_2_text, city_name, state_code, zip_code, county_code,
       COLUMNS('^mailing_'),
       phone_number, hcp_number, full_scope_flag,
       coalesce(share_of_cost_flag, 'N') AS share_of_cost_flag,
       'N' AS ccs_flag,
       NULL::date AS ccs_start_date,
       NULL::date AS ccs_end_date,
       pcp.provider_organisation_name[:60] AS pcp_organisation_name,
       pcp.provider_npi AS pcp_npi,
       pcp.provider_address_line_1_text[:55] AS pcp_address_line_1_text,
       pcp.provider_address_line_2_text[:55] AS pcp_address_line_2_text,
       pcp.provider_city_name[:30] AS pcp_city_name,
       pcp.provider_state_code AS pcp_state_code,
       pcp.provider_zip_code[:5] AS pcp_zip_code,
       pcp.provider_phone_number[:20] AS pcp_phone_number,
       employment_status_code, direct_member_flag, wellrec_scope,
       span_row_key AS source_member_version_key,
       cob_carrier_count
FROM span_record
JOIN member_outbound_profile USING (member_identifier)
LEFT JOIN carriers
    USING (feed_code, member_identifier, benefit_plan_identifier, member_benefit_plan_start_date)
