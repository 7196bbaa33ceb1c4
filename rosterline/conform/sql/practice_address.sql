-- uses: unexpired_supplier_record
SELECT DISTINCT ON (1)
       trim(supplier_location_hcc_id, ' ') AS supplier_location_identifier,
       hist_fact_key AS location_version_key,
       nullif(trim(address_line, ' '), '') AS address_line_1_text,
       nullif(trim(address_line_2, ' '), '') AS address_line_2_text,
       nullif(trim(city_name, ' '), '') AS city_name,
       if(length(trim(state_code, ' ')) = 2, trim(state_code, ' '), NULL) AS state_code,
       if(trim(zip_code, ' ') IN ('', '-'), NULL, trim(zip_code, ' ')) AS zip_code
FROM unexpired_supplier_record
LEFT JOIN postal_address a
       ON supplier_loc_hist_fact_key = hist_fact_key
      AND a.deleted_flag IS DISTINCT FROM 'Y'
      AND trim(rec_type, ' ') = 'SUPPLIER_LOCATION_PRACTICE'
WHERE record_kind = 'LOCATION' AND supplier_location_identifier <> ''
ORDER BY version_exp_date NULLS LAST, hist_fact_key DESC, address_type IS NOT NULL, address_oid DESC
