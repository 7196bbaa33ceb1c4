-- uses: provider_assignment, supplier_directory, practice_address
SELECT member_identifier, provider_relationship, effective_date, expiration_date,
       supplier_location_identifier, supplier_identifier, supplier_network_identifier,
       provider_organisation_name, provider_npi,
       address_line_1_text AS provider_address_line_1_text,
       address_line_2_text AS provider_address_line_2_text,
       city_name AS provider_city_name,
       state_code AS provider_state_code,
       zip_code AS provider_zip_code,
       provider_contact_name, provider_phone_number, provider_phone_extension,
       auto_assigned_flag, selection_reason_name, source_member_version_key
FROM provider_assignment
LEFT JOIN supplier_directory USING (supplier_identifier)
LEFT JOIN practice_address USING (supplier_location_identifier)
