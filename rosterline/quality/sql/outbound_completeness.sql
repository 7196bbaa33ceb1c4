-- uses: feed_population, member_outbound_profile
WITH checked AS (
    SELECT feed_code, member_identifier,
           (first_name || last_name) IS NOT NULL AS name,
           (birth_date BETWEEN '1900-01-01' AND '2100-01-01') IS TRUE AS birth_date,
           (gender_code IN ('F', 'M', 'U')) IS TRUE AS gender,
           regexp_matches(cin_identifier, '[^0]') IS TRUE AS client_number,
           (address_line_1_text || city_name || state_code || zip_code) IS NOT NULL AS home_address,
           hcp_number IS NOT NULL AS county_plan_code,
           (pub_start_date BETWEEN '1900-01-01' AND '2100-01-01') IS TRUE
               AND (pub_end_date BETWEEN '1900-01-01' AND '2100-01-01') IS NOT FALSE
               AS coverage_dates
    FROM feed_population JOIN member_outbound_profile USING (member_identifier)
), with_any AS (
    SELECT *, least(*COLUMNS(* EXCLUDE (feed_code, member_identifier))) AS "any" FROM checked
)
SELECT feed_code, field,
       count(DISTINCT member_identifier) FILTER (NOT usable) AS members_lacking,
       count(DISTINCT member_identifier) AS members
FROM (UNPIVOT with_any ON COLUMNS(* EXCLUDE (feed_code, member_identifier))
      INTO NAME field VALUE usable)
GROUP BY ALL
