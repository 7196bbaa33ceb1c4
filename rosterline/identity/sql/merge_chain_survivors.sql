-- uses: load_attribute, load_member
WITH RECURSIVE pointer AS (
    SELECT member_identifier AS origin, attribute_value AS target
    FROM load_attribute SEMI JOIN load_member USING (member_identifier)
    WHERE attribute_name = 'Merged Into' AND attribute_value IS NOT NULL
), walk(origin, reached, passed) AS (
    SELECT origin, target, [origin] FROM pointer
    UNION ALL
    SELECT walk.origin, target, list_append(passed, reached)
    FROM walk JOIN pointer ON pointer.origin = reached
    WHERE NOT list_contains(passed, reached)
), arrival AS (
    FROM walk WHERE reached NOT IN (SELECT origin FROM pointer)
)
SELECT origin AS member_identifier,
       CASE WHEN reached IS NULL THEN 'LOOP'
            WHEN reached IN (SELECT m.member_identifier FROM load_member m) THEN 'RESOLVED'
            ELSE 'DANGLING' END AS outcome,
       reached AS final_identifier,
       len(passed)::int AS hops
FROM pointer
LEFT JOIN arrival USING (origin)
