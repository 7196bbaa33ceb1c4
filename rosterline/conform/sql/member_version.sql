-- Every member version that could be loaded on some day.
SELECT *,
       trim(member_hcc_id, ' ') AS member_identifier,
       coalesce(version_eff_date, '-infinity') AS holds_from,
       coalesce(version_exp_date, 'infinity') AS holds_until
FROM member_history
WHERE deleted_flag IS DISTINCT FROM 'Y' AND member_hcc_id IS NOT NULL AND member_status IS NOT NULL
