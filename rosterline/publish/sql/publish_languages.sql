-- uses: span_record, load_language, current_language_entry
WITH chosen AS (
    SELECT DISTINCT ON (member_identifier, language_use) *
    FROM load_language
    ORDER BY priority NULLS FIRST, language_code
)
SELECT reference_date, feed_code, member_identifier, benefit_plan_identifier,
       member_benefit_plan_start_date,
       if(language_use = 'SPOKEN', '7', '6') AS language_use_indicator,
       (SELECT trim(min(lang_x12_code), ' ')
        FROM current_language_entry
        WHERE trim(lang_description, ' ') = trim(chosen.language_code, ' ')
          AND trim(lang_x12_code, ' ') <> '') AS language_code,
       source_member_version_key
FROM span_record
JOIN chosen USING (member_identifier)
