"""Declared schemas of the raw source tables. Timestamps have no time zone."""

SOURCE_SCHEMAS = {
    "member_history": """
        member_history_fact_key bigint, member_hcc_id string, member_last_name string,
        member_first_name string, member_middle_name string, member_name_prefix string,
        member_name_suffix string, member_birth_date timestamp_ntz, member_death_date timestamp_ntz,
        member_gender_code string, marital_status_code string, is_native_american_alaskan string,
        member_status string, hcp_number string, member_effective_date timestamp_ntz,
        member_termination_date timestamp_ntz, employment_status_code string,
        version_eff_date timestamp_ntz, version_exp_date timestamp_ntz, deleted_flag string""",
    "plan_selection": """
        member_plan_sel_hist_fact_key bigint, member_hcc_id string, benefit_plan_hcc_id string,
        member_plan_start_date timestamp_ntz, member_plan_end_date timestamp_ntz,
        is_fullscope string, is_soc string, member_terminate_reason_name string,
        disenroll_reason string, deleted_flag string""",
    "postal_address": """
        address_oid bigint, member_history_fact_key bigint, member_hcc_id string,
        supplier_loc_hist_fact_key bigint, member_address_type_name string, address_type string,
        rec_type string, address_line string, address_line_2 string, address_line_3 string,
        city_name string, state_code string, zip_code string, zip_4_code string,
        county_code string, country_code string, eff_date timestamp_ntz, end_date timestamp_ntz,
        priority int, deleted_flag string""",
    "member_detail": """
        detail_oid bigint, detail_kind string, member_history_fact_key bigint,
        member_hcc_id string, priority int, spoken_lang string, written_lang string,
        language_domain_code string, lang_source string, ethnicity_code string,
        ethnicity_name string, phone_type_name string, phone_country_cd string,
        phone_area_cd string, phone_nbr string, phone_ext_nbr string,
        contact_info_email_addr_txt string, udt_name string, udt_attr_name string,
        udt_attr_value string, deleted_flag string""",
    "member_other_id": """
        member_other_id_oid bigint, member_history_fact_key bigint, member_hcc_id string,
        id_type_code string, id_type_name string, identification_number string,
        effective_start_date timestamp_ntz, effective_end_date timestamp_ntz, state_code string,
        country_code string, deleted_flag string""",
    "member_provider": """
        member_provider_oid bigint, member_history_fact_key bigint, member_hcc_id string,
        member_provider_relationship string, member_provider_effective_date timestamp_ntz,
        member_provider_expiration_date timestamp_ntz, member_provider_current_flag string,
        supplier_hcc_id string, supplier_location_hcc_id string, supplier_network_hcc_id string,
        auto_assigned string, provider_selection_reason_name string, deleted_flag string""",
    "supplier_history": """
        hist_fact_key bigint, record_kind string, supplier_hcc_id string, supplier_name string,
        supplier_npi string, supplier_contact_name string, telephone_number string,
        telephone_extension string, version_exp_date timestamp_ntz,
        supplier_location_hcc_id string, deleted_flag string""",
    "compliance_program": """
        compliance_program_oid bigint, member_history_fact_key bigint, member_hcc_id string,
        program_name string, member_compl_prog_eff_date timestamp_ntz,
        member_compl_prog_term_date timestamp_ntz, priority string, compliance_code string,
        compl_prog_status string, member_compl_prog_current_flag string, deleted_flag string""",
    "other_insurance": """
        member_other_insurance_oid bigint, member_hcc_id string, cob_policy_key bigint,
        other_insurance_company_name string, cob_policy_id_alias string, plan_id string,
        plan_name string, benefit_plan_type_code string, other_ins_priority_code string,
        is_primary string, is_secondary string, effective_date timestamp_ntz,
        termination_date timestamp_ntz, subscriber_name string, subscriber_dob timestamp_ntz,
        subscriber_gender_code string, version_eff_date timestamp_ntz,
        version_exp_date timestamp_ntz, deleted_flag string""",
    "code_xwalk": """
        xwalk_name string, state_hcp_num string, county_name string, county_code string,
        county_no string, program string, lang_hrp_code string, lang_description string,
        lang_x12_code string, end_date timestamp_ntz""",
    "publication_feed": """
        feed_code string, active_flag string, file_type string, span_policy string,
        eligibility_date_source string, eligibility_timeframe_count int,
        eligibility_timeframe_qualifier string, member_status_filter string, county_filter string,
        benefit_plan_filter string, capitation_network_scope string,
        capitation_supplier_scope string, wellrec_county_exception string, exclude_hcp_list string,
        exclude_benefit_plan_list string, include_direct_members_flag string,
        exclude_deceased_flag string, exclude_newborn_flag string,
        exclude_non_full_scope_flag string, exclude_unmet_soc_flag string,
        exclude_wellrec_only_flag string, exclude_duplicate_flag string,
        require_cin_extended_flag string""",
    "load_run": """
        run_identifier bigint, entity_name string, reference_date date, feed_code string,
        started_at timestamp_ntz, finished_at timestamp_ntz, status_code string,
        rows_loaded_count bigint, halt_reason string""",
    "plan_selection_receipt": """
        receipt_oid bigint, member_plan_sel_hist_fact_key bigint, stated_at timestamp_ntz""",
    "recipient_roster": """
        roster_oid bigint, feed_code string, reference_date date, member_id string, plan_id string,
        start_date date, end_date date""",
    "feed_partner": """
        feed_code string, sender_id string, receiver_id string, sponsor_name string,
        sponsor_tax_id string, insurer_name string, insurer_tax_id string""",
}
