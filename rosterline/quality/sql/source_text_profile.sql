(WITH text_table AS (
    SELECT * EXCLUDE (
        member_history_fact_key, member_birth_date, member_death_date,
        member_effective_date, member_termination_date, version_eff_date, version_exp_date)
    FROM member_history)
 SELECT 'member_history' AS source_table, * FROM {text_column_profile given text_table})
UNION ALL
(WITH text_table AS (
    SELECT * EXCLUDE (
        member_plan_sel_hist_fact_key, member_plan_start_date, member_plan_end_date)
    FROM plan_selection)
 SELECT 'plan_selection' AS source_table, * FROM {text_column_profile given text_table})
UNION ALL
(WITH text_table AS (
    SELECT * EXCLUDE (
        address_oid, member_history_fact_key, supplier_loc_hist_fact_key, eff_date,
        end_date, priority)
    FROM postal_address)
 SELECT 'postal_address' AS source_table, * FROM {text_column_profile given text_table})
UNION ALL
(WITH text_table AS (
    SELECT * EXCLUDE (
        detail_oid, member_history_fact_key, priority)
    FROM member_detail)
 SELECT 'member_detail' AS source_table, * FROM {text_column_profile given text_table})
