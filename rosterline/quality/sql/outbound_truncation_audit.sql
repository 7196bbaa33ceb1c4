-- uses: load_member, load_address, load_ethnicity, load_provider, load_other_insurance
WITH field(entity_name, column_name, width) AS (
    VALUES ('member', 'last_name', 60), ('member', 'first_name', 35), ('member', 'middle_name', 25),
           ('member', 'name_prefix', 10), ('member', 'name_suffix', 10),
           ('address', 'address_line_1_text', 55), ('address', 'address_line_2_text', 55),
           ('address', 'city_name', 30), ('address', 'zip_code', 5),
           ('ethnicity', 'ethnicity_code', 10),
           ('provider', 'provider_organisation_name', 60),
           ('provider', 'provider_phone_number', 20),
           ('other_insurance', 'carrier_name', 60)
), filled AS (
    UNPIVOT (
        SELECT last_name, first_name, middle_name, name_prefix, name_suffix FROM load_member
        UNION ALL BY NAME
        SELECT address_line_1_text, address_line_2_text, city_name, zip_code FROM load_address
        UNION ALL BY NAME SELECT ethnicity_code FROM load_ethnicity
        UNION ALL BY NAME
        SELECT provider_organisation_name, provider_phone_number FROM load_provider
        UNION ALL BY NAME SELECT carrier_name FROM load_other_insurance
    ) ON COLUMNS(*) INTO NAME column_name VALUE text
)
SELECT entity_name, column_name, width,
       count(text) AS filled_rows,
       count(*) FILTER (length(text) > width) AS truncated_rows,
       max(length(text))::int AS max_length,
       count(DISTINCT text) - count(DISTINCT left(text, width)) AS values_merged
FROM field
LEFT JOIN filled USING (column_name)
GROUP BY ALL
