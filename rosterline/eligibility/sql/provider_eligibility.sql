-- uses: active_feed, load_member, provider_assignment
SELECT feed_code, m.member_identifier,
       source.effective_date AS source_effective_date,
       pcp.effective_date AS pcp_effective_date,
       source.expiration_date AS source_expiration_date,
       if(pcp.effective_date IS NULL OR starts_with(pcp.supplier_location_identifier, 'Pseudo'),
          'Y', 'N') AS direct_member_flag,
       capitation_network_scope IS NULL
           OR list_contains(capitation_network_scope, source.supplier_network_identifier) IS TRUE
           AS network_ok,
       capitation_supplier_scope IS NULL
           OR list_contains(capitation_supplier_scope, source.supplier_identifier) IS TRUE
           AS supplier_ok,
       CASE include_direct_members_flag
           WHEN 'Y' THEN true
           WHEN 'O' THEN direct_member_flag = 'Y'
           WHEN 'N' THEN direct_member_flag = 'N' AND pcp.supplier_location_identifier IS NOT NULL
           ELSE false END AS direct_ok,
       network_ok AND supplier_ok AND direct_ok AS eligible
FROM (FROM active_feed, load_member) m
LEFT JOIN provider_assignment source
       ON (source.member_identifier = m.member_identifier)
      AND source.provider_relationship = eligibility_date_source
LEFT JOIN (FROM provider_assignment WHERE provider_relationship = 'PCP') pcp
       ON pcp.member_identifier = m.member_identifier
