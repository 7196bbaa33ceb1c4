-- uses: unexpired_supplier_record
SELECT DISTINCT ON (1)
       trim(supplier_hcc_id, ' ') AS supplier_identifier,
       supplier_name[:150] AS provider_organisation_name,
       nullif(trim(supplier_npi, ' '), '') AS provider_npi,
       supplier_contact_name[:500] AS provider_contact_name,
       nullif(trim(telephone_number, ' ')[:34], '') AS provider_phone_number,
       nullif(trim(telephone_extension, ' ')[:7], '') AS provider_phone_extension
FROM unexpired_supplier_record
WHERE record_kind = 'SUPPLIER' AND supplier_identifier <> ''
ORDER BY version_exp_date NULLS LAST, hist_fact_key DESC
