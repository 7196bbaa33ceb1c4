-- uses: staged_language, current_language_entry
SELECT DISTINCT ON (member_identifier, language_use, language_code)
       member_identifier,
       if(spoken IS NULL, 'WRITTEN', 'SPOKEN') AS language_use,
       coalesce(lang_description, spoken, written)[:50] AS language_code,
       priority,
       lang_source[:15] AS language_source,
       member_history_fact_key AS source_member_version_key
FROM staged_language
LEFT JOIN current_language_entry ON trim(lang_hrp_code, ' ') = trim(language_domain_code, ' ')
ORDER BY priority NULLS FIRST, detail_oid DESC
