-- uses: load_member
WITH last_month AS (
    WITH report_day AS (SELECT DATE '2026-08-01' AS day) FROM {load_member given report_day}
)
SELECT member_identifier,
       CASE WHEN o.source_member_version_key IS NULL THEN 'INSERT'
            WHEN n.source_member_version_key IS NULL THEN 'DELETE'
            WHEN o.source_member_version_key = n.source_member_version_key THEN 'KEEP'
            ELSE 'UPDATE' END AS action,
       o.source_member_version_key AS old_version_key,
       n.source_member_version_key AS new_version_key,
       n.member_status_code, n.hcp_number, n.enrollment_end_date
FROM last_month o
FULL JOIN load_member n USING (member_identifier)
