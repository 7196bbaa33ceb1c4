-- uses: home_address, load_contact
WITH holding(member_identifier, token, max_holders) AS (
    SELECT member_identifier,
           [translate(part, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR part IN ['home', address_line_1_text, coalesce(address_line_2_text, ''),
                         zip_code[:5]]],
           12
    FROM home_address
    WHERE address_line_1_text IS NOT NULL AND zip_code IS NOT NULL
    UNION ALL
    SELECT member_identifier, ['phone', phone_area_code, phone_number], 12
    FROM load_contact
    WHERE phone_area_code IS NOT NULL
)
SELECT member_identifier, cluster_id AS household_id, cluster_size AS household_size
FROM {linked_cluster given holding}
