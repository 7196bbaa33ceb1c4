-- uses: member_version, load_hcp
WITH chosen AS (
    SELECT DISTINCT ON (day, member_identifier) *
    FROM member_version,
         generate_series(DATE '2024-10-01', DATE '2026-09-01', INTERVAL 1 MONTH) calendar(day)
    WHERE holds_from <= day AND day < holds_until
    ORDER BY member_effective_date::date DESC NULLS LAST, member_history_fact_key DESC
)
SELECT day::date AS as_of_date, known.hcp_number, member_status[:1] AS member_status_code,
       count(*) AS members,
       count(member_death_date) AS deceased_members
FROM chosen
LEFT JOIN load_hcp known ON known.hcp_number = trim(chosen.hcp_number, ' ')
GROUP BY ALL
