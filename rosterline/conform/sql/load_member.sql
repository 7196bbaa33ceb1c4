-- uses: staged_member, load_hcp
SELECT member_identifier,
       nullif(trim(member_last_name, ' '), '') AS last_name,
       nullif(trim(member_first_name, ' '), '') AS first_name,
       nullif(trim(member_middle_name, ' '), '') AS middle_name,
       nullif(trim(member_name_prefix, ' '), '') AS name_prefix,
       nullif(trim(member_name_suffix, ' '), '') AS name_suffix,
       member_birth_date::date AS birth_date,
       member_death_date::date AS death_date,
       member_gender_code[:1] AS gender_code,
       marital_status_code[:1] AS marital_status_code,
       NULL::varchar AS medicare_status_code,
       is_native_american_alaskan[:1] AS native_american_alaskan_flag,
       member_status[:1] AS member_status_code,
       known.hcp_number,
       member_effective_date::date AS enrollment_start_date,
       CASE WHEN member_termination_date::date NOT IN (DATE '1800-01-01', DATE '3000-01-01')
            THEN member_termination_date::date END AS enrollment_end_date,
       'N' AS ccs_flag,
       nullif(trim(employment_status_code, ' '), '') AS employment_status_code,
       member_history_fact_key AS source_member_version_key
FROM staged_member s
LEFT JOIN load_hcp known ON known.hcp_number = trim(s.hcp_number, ' ')
QUALIFY row_number() OVER (
    PARTITION BY member_identifier
    ORDER BY enrollment_start_date DESC NULLS LAST, member_history_fact_key DESC) = 1
