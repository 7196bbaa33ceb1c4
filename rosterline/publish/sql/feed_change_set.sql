-- uses: feed_population
WITH next_month AS (
    WITH report_day AS (SELECT DATE '2026-10-01' AS day) FROM {feed_population given report_day}
), compared AS (
    SELECT coalesce(o.feed_code, n.feed_code) AS feed_code,
           coalesce(o.member_identifier, n.member_identifier) AS member_identifier,
           coalesce(o.benefit_plan_identifier, n.benefit_plan_identifier)
               AS benefit_plan_identifier,
           coalesce(o.pub_start_date, n.pub_start_date) AS pub_start_date,
           CASE WHEN o.feed_code IS NULL THEN 'ADD'
                WHEN n.feed_code IS NULL THEN 'DROP'
                ELSE 'CHANGE' END AS change_type,
           o.pub_end_date AS old_end_date,
           n.pub_end_date AS new_end_date,
           CASE WHEN change_type = 'CHANGE' THEN concat_ws(',',
               if(o.pub_end_date IS DISTINCT FROM n.pub_end_date, 'pub_end_date', NULL),
               if(o.full_scope_flag IS DISTINCT FROM n.full_scope_flag, 'full_scope_flag', NULL),
               if(o.share_of_cost_flag IS DISTINCT FROM n.share_of_cost_flag,
                  'share_of_cost_flag', NULL),
               if(o.direct_member_flag <> n.direct_member_flag, 'direct_member_flag', NULL),
               if(o.wellrec_scope <> n.wellrec_scope, 'wellrec_scope', NULL)) END AS changed_columns
    FROM feed_population o
    FULL JOIN next_month n
           ON o.feed_code = n.feed_code
          AND o.member_identifier = n.member_identifier
          AND o.benefit_plan_identifier = n.benefit_plan_identifier
          AND o.pub_start_date IS NOT DISTINCT FROM n.pub_start_date
)
FROM compared WHERE changed_columns IS DISTINCT FROM ''
