-- uses: staged_member, load_member
SELECT member_identifier,
       count(DISTINCT member_history_fact_key) AS versions,
       any_value(source_member_version_key) AS kept_version_key,
       max(member_history_fact_key) AS newest_version_key,
       count(DISTINCT member_status[:1]) > 1 AS status_differs,
       count(DISTINCT coalesce(trim(s.hcp_number, ' '), '')) > 1 AS hcp_differs,
       count(DISTINCT [member_birth_date::date]) > 1 AS birth_date_differs
FROM staged_member s
JOIN load_member USING (member_identifier)
GROUP BY member_identifier
HAVING versions > 1
