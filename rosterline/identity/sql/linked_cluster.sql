-- uses: load_member
-- Clusters over holding(member_identifier, token, max_holders), which the caller defines.
WITH RECURSIVE usable AS (
    FROM (SELECT DISTINCT * FROM holding SEMI JOIN load_member USING (member_identifier))
    QUALIFY count(*) OVER (PARTITION BY token) <= max_holders
), link AS (
    SELECT DISTINCT a.member_identifier AS near, b.member_identifier AS far
    FROM usable a JOIN usable b USING (token)
), reach(member_identifier, reached) AS (
    SELECT member_identifier, member_identifier FROM load_member
    UNION
    SELECT member_identifier, far FROM reach JOIN link ON near = reached
)
SELECT member_identifier, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY ALL
