-- uses: load_hcp, staged_member, load_member, load_span
SELECT unnest(['hcp', 'member', 'span', 'members_with_several_versions', 'zero_day_spans'])
           AS measure,
       unnest([
           (SELECT count(*) FROM load_hcp),
           (SELECT count(*) FROM load_member),
           (SELECT count(*) FROM load_span),
           (SELECT count(DISTINCT member_identifier)
            FROM (FROM staged_member QUALIFY count(*) OVER (PARTITION BY member_identifier) > 1)),
           (SELECT count(*) FROM load_span
            WHERE member_benefit_plan_end_date - member_benefit_plan_start_date = 0)
       ]) AS total
