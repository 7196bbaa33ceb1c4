-- uses: member_version
WITH stated AS (
    SELECT DISTINCT member_identifier, member_history_fact_key, holds_from, version_eff_date,
           member_status[:1] AS member_status_code,
           nullif(trim(hcp_number, ' '), '') AS hcp_number
    FROM member_version
), placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY member_identifier
                              ORDER BY holds_from, member_history_fact_key) AS place,
           row_number() OVER (PARTITION BY member_identifier, member_status_code, hcp_number
                              ORDER BY holds_from, member_history_fact_key) AS place_in_state
    FROM stated
), period AS (
    SELECT member_identifier, member_status_code, hcp_number,
           min(place) AS first_place,
           first(version_eff_date ORDER BY place)::date AS valid_from,
           count(*) AS versions
    FROM placed
    GROUP BY 1, 2, 3, place - place_in_state
)
SELECT member_identifier,
       (row_number() OVER later)::int AS period_number,
       member_status_code, hcp_number, valid_from,
       lead(valid_from) OVER later AS valid_to,
       versions
FROM period
WINDOW later AS (PARTITION BY member_identifier ORDER BY first_place)
