-- uses: load_member, report_day
WITH classified AS (
    SELECT 'member_history' AS source_table, 'SUPERSEDED' AS surplus,
           [trim(member_hcc_id, ' ')] AS load_key,
           CASE WHEN deleted_flag = 'Y' THEN 'DELETED'
                WHEN version_eff_date > day OR version_exp_date <= day THEN 'NOT_IN_FORCE'
                WHEN member_hcc_id IS NULL OR member_status IS NULL THEN 'MISSING_VALUE'
           END AS fault
    FROM member_history, report_day
    UNION ALL
    SELECT 'plan_selection', 'COLLAPSED',
           [trim(member_hcc_id, ' '), trim(benefit_plan_hcc_id, ' ')[:50],
            member_plan_start_date::date::varchar] AS span_key,
           CASE WHEN deleted_flag = 'Y' THEN 'DELETED'
                WHEN list_count(span_key) < 3 THEN 'MISSING_VALUE'
                WHEN member_identifier IS NULL THEN 'UNKNOWN_MEMBER'
                WHEN member_plan_end_date::date NOT IN (DATE '1800-01-01', DATE '3000-01-01')
                     AND member_plan_end_date::date < member_plan_start_date::date THEN 'REVERSED'
           END
    FROM plan_selection
    LEFT JOIN load_member ON member_identifier = trim(member_hcc_id, ' ')
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_table, fault, load_key) AS place
    FROM classified
)
SELECT source_table,
       coalesce(fault, if(place = 1, 'LOADED', surplus)) AS reason,
       count(*) AS row_count
FROM numbered
GROUP BY ALL
