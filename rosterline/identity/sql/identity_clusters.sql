-- uses: client_number
WITH holding(member_identifier, token, max_holders) AS (SELECT *, 10 FROM client_number)
FROM {linked_cluster given holding}
