-- uses: load_member, home_address, load_span, provider_assignment
WITH listed AS (
    SELECT DISTINCT feed_code, setting, unnest(string_split(replace(items, ' ', ''), ',')) AS item
    FROM (UNPIVOT publication_feed ON COLUMNS('_(filter|scope|exception|list)$')
          INTO NAME setting VALUE items)
), held AS (
    UNPIVOT (
        SELECT member_identifier,
               member_status_code AS member_status_filter,
               hcp_number AS exclude_hcp_list,
               county_2char_code AS county_filter,
               county_2char_code AS wellrec_county_exception,
               benefit_plan_identifier AS benefit_plan_filter,
               benefit_plan_identifier AS exclude_benefit_plan_list,
               supplier_network_identifier AS capitation_network_scope,
               supplier_identifier AS capitation_supplier_scope
        FROM load_member
        LEFT JOIN home_address USING (member_identifier)
        LEFT JOIN load_span USING (member_identifier)
        LEFT JOIN provider_assignment USING (member_identifier)
    ) ON COLUMNS(* EXCLUDE (member_identifier)) INTO NAME setting VALUE item
)
SELECT feed_code, setting, item, count(DISTINCT member_identifier) AS matching_members
FROM listed
LEFT JOIN held USING (setting, item)
GROUP BY ALL
