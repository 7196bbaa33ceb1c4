WITH neighbours AS (
    SELECT member_history_fact_key AS version_key,
           trim(member_hcc_id, ' ') AS member_identifier,
           lead(member_history_fact_key) OVER later AS next_version_key,
           version_exp_date AS expiry,
           lead(version_eff_date) OVER later AS next_start
    FROM (SELECT DISTINCT * FROM member_history)
    WHERE deleted_flag IS DISTINCT FROM 'Y' AND member_hcc_id IS NOT NULL
    WINDOW later AS (PARTITION BY trim(member_hcc_id, ' ')
                     ORDER BY version_eff_date NULLS FIRST, member_history_fact_key)
)
SELECT version_key, member_identifier, next_version_key,
       if(expiry < next_start, 'GAP', 'OVERLAP') AS defect,
       abs(expiry::date - next_start::date)::int AS days
FROM neighbours
WHERE next_version_key IS NOT NULL AND (expiry = next_start) IS NOT TRUE
