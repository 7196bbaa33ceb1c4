-- uses: load_member, client_number, load_attribute
WITH person AS (
    SELECT member_identifier, birth_date,
           translate(COLUMNS('^(first|last)_name$'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM load_member
    WHERE birth_date > '1900-01-01' AND birth_date < '2100-01-01'
      AND first_name IS NOT NULL AND last_name IS NOT NULL
), pair AS (
    SELECT a.member_identifier AS member_a, b.member_identifier AS member_b, birth_date,
           if(a.first_name = b.first_name, a.last_name, a.first_name) AS x,
           if(a.first_name = b.first_name, b.last_name, b.first_name) AS y
    FROM person a JOIN person b USING (birth_date)
    WHERE member_a < member_b AND (a.first_name = b.first_name OR a.last_name = b.last_name)
), flagged AS (
    SELECT member_identifier FROM load_attribute
    WHERE attribute_name = 'Duplicate Invalid Record' AND upper(attribute_value) = 'TRUE'
)
SELECT member_a, member_b, birth_date, (x <> y)::int AS name_distance,
       EXISTS (FROM client_number a JOIN client_number b USING (identification_number)
               WHERE a.member_identifier = member_a AND b.member_identifier = member_b)
                   AS shares_cin,
       (member_a IN (FROM flagged) OR member_b IN (FROM flagged)) IS TRUE AS already_flagged
FROM pair
-- The built-in edit distance counts bytes, so each single edit is tried on code points.
WHERE list_bool_or([
    left(x, i) = left(y, i)
        AND (x[i + 2:] = y[i + 2:] OR x[i + 2:] = y[i + 1:] OR x[i + 1:] = y[i + 2:])
    FOR i IN range(length(x) + 1)])
