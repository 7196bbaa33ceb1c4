-- uses: load_member
SELECT trim(member_hcc_id, ' ') AS member_identifier,
       trim(benefit_plan_hcc_id, ' ')[:50] AS benefit_plan_identifier,
       member_plan_start_date::date AS member_benefit_plan_start_date,
       CASE WHEN member_plan_end_date::date NOT IN (DATE '1800-01-01', DATE '3000-01-01')
            THEN member_plan_end_date::date END AS end_day,
       *
FROM plan_selection
WHERE deleted_flag IS DISTINCT FROM 'Y'
  AND benefit_plan_hcc_id IS NOT NULL
  AND coalesce(end_day, 'infinity') >= member_benefit_plan_start_date
  AND trim(member_hcc_id, ' ') IN (SELECT member_identifier FROM load_member)
