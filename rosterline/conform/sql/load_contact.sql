-- uses: loaded_detail
SELECT DISTINCT ON (1, 2)
       member_identifier,
       trim(phone_type_name, ' ') AS phone_type_name,
       nullif(trim(phone_country_cd, ' '), '') AS phone_country_code,
       nullif(trim(phone_area_cd, ' '), '') AS phone_area_code,
       trim(phone_nbr, ' ') AS phone_number,
       nullif(trim(phone_ext_nbr, ' '), '') AS phone_extension,
       nullif(trim(contact_info_email_addr_txt, ' '), '') AS email_address,
       member_history_fact_key AS source_member_version_key
FROM loaded_detail
WHERE detail_kind = 'CONTACT' AND trim(phone_type_name, ' ') <> '' AND trim(phone_nbr, ' ') <> ''
ORDER BY detail_oid DESC
