WITH county AS (
    SELECT *, trim(state_hcp_num, ' ') AS hcp_number, trim(county_no, ' ') AS number_text
    FROM code_xwalk
    WHERE xwalk_name = 'COUNTY'
)
SELECT hcp_number,
       max(county_name) AS hcp_name,
       max(county_code[:2]) AS county_code,
       max(CASE WHEN number_text = '' THEN 0
                WHEN regexp_full_match(number_text, '[+-]?[0-9]+')
                THEN try_cast(number_text AS smallint) END)::smallint AS county_number,
       max(program[:30]) AS county_program_name
FROM county
WHERE hcp_number <> ''
GROUP BY hcp_number
