-- uses: loaded_version, load_member, load_hcp
WITH typed AS (
    SELECT trim(member_hcc_id, ' ') AS member_identifier,
           coalesce(nullif(trim(member_address_type_name, ' '), ''), 'UNKNOWN') AS type_name,
           if(trim(address_type, ' ') = 'PO Box Address', 'PO Box Address', '') AS box_type,
           *
    FROM postal_address SEMI JOIN loaded_version USING (member_history_fact_key)
    WHERE deleted_flag IS DISTINCT FROM 'Y'
), best AS (
    SELECT DISTINCT ON (member_identifier, type_name, box_type) *
    FROM typed
    ORDER BY priority NULLS FIRST, address_oid DESC
)
SELECT member_identifier,
       type_name AS address_type_name,
       box_type AS address_type,
       rec_type[:50] AS rec_type,
       nullif(trim(address_line, ' '), '') AS address_line_1_text,
       nullif(trim(address_line_2, ' '), '') AS address_line_2_text,
       nullif(trim(address_line_3, ' '), '') AS address_line_3_text,
       nullif(trim(city_name, ' '), '') AS city_name,
       if(length(trim(state_code, ' ')) = 2, trim(state_code, ' '), NULL) AS state_code,
       if(trim(zip_code, ' ') IN ('', '-'), NULL, trim(zip_code, ' ')) AS zip_code,
       nullif(trim(zip_4_code, ' '), '') AS zip_plus4,
       if(trim(best.county_code, ' ') IN ('', '-'), NULL, trim(best.county_code, ' '))
           AS county_fips_code,
       nullif(trim(country_code, ' '), '') AS country_code,
       if(eff_date BETWEEN '1900-01-01' AND '2100-01-01', eff_date::date, NULL) AS effective_date,
       if(end_date BETWEEN '1900-01-01' AND '2100-01-01', end_date::date, NULL) AS end_date,
       priority,
       load_hcp.county_number,
       load_hcp.county_code AS county_2char_code,
       member_history_fact_key AS source_member_version_key
FROM best
JOIN load_member USING (member_identifier)
LEFT JOIN load_hcp USING (hcp_number)
