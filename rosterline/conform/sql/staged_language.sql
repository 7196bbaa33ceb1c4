-- uses: loaded_detail
SELECT *,
       nullif(trim(spoken_lang, ' '), '') AS spoken,
       nullif(trim(written_lang, ' '), '') AS written
FROM loaded_detail
WHERE detail_kind = 'LANGUAGE' AND (spoken IS NOT NULL OR written IS NOT NULL)
