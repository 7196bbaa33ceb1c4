-- uses: active_feed, load_span, reference_day
SELECT feed_code, member_identifier, benefit_plan_identifier, member_benefit_plan_start_date,
       (reference_date - CASE eligibility_timeframe_qualifier
            WHEN 'DAY' THEN to_days(eligibility_timeframe_count)
            WHEN 'MONTH' THEN to_months(eligibility_timeframe_count)
            WHEN 'YEAR' THEN to_years(eligibility_timeframe_count)
            ELSE to_days(0) END)::date AS lookback_from,
       (member_benefit_plan_end_date > member_benefit_plan_start_date) IS NOT FALSE AS coverage_ok,
       member_benefit_plan_start_date <= reference_date
           AND ((member_benefit_plan_end_date > reference_date) IS NOT FALSE
                OR (member_benefit_plan_end_date >= lookback_from) IS TRUE) AS window_ok,
       list_contains(benefit_plan_filter, benefit_plan_identifier) IS NOT FALSE AS plan_ok,
       list_contains(exclude_benefit_plan_list, benefit_plan_identifier) IS NOT TRUE
           AS plan_exclusion_ok,
       benefit_plan_identifier = 'MCAL001' OR NOT exclude_non_full_scope AS full_scope_ok,
       NOT (exclude_unmet_soc AND benefit_plan_identifier IN ('MCAL011', 'WR002')) AS soc_ok,
       coverage_ok AND window_ok AND plan_ok AND plan_exclusion_ok AND full_scope_ok AND soc_ok
           AS eligible
FROM active_feed, load_span, reference_day
