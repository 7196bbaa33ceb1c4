"""Primary keys and schemas of the conformed and published tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rosterline.codes import MEMBER, PLAN, BATCH_ID, SNAPSHOT_KEY, SPAN_KEY


@dataclass(frozen=True)
class Table:
    """A table definition: primary key columns and a DDL schema string ("name type, ...")."""

    key: tuple[str, ...]
    ddl: str

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def date_columns(self) -> list[str]:
        return [name for name, dtype in self.types.items() if dtype == "date"]

    @property
    def stamped(self) -> "Table":
        """The definition as stored, with a batch ID column for the run that wrote each row."""
        return Table(self.key, f"{self.ddl}, {BATCH_ID} bigint")

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        ]
        return spark.range(0).selectExpr(*null_exprs)


CORE_TABLES = {
    "hcp": Table(
        ("hcp_number",),
        """hcp_number string, hcp_name string, county_code string, county_number smallint,
        county_program_name string""",
    ),
    "member": Table(
        (MEMBER,),
        """member_identifier string, last_name string, first_name string, middle_name string,
        name_prefix string, name_suffix string, birth_date date, death_date date,
        gender_code string, marital_status_code string, medicare_status_code string,
        native_american_alaskan_flag string, member_status_code string, hcp_number string,
        enrollment_start_date date, enrollment_end_date date, ccs_flag string,
        employment_status_code string, source_member_version_key bigint""",
    ),
    "span": Table(
        SPAN_KEY,
        """member_identifier string, benefit_plan_identifier string,
        member_benefit_plan_start_date date, member_benefit_plan_end_date date,
        full_scope_flag string, share_of_cost_flag string, terminate_reason_name string,
        disenroll_reason string, source_member_version_key bigint""",
    ),
}

SATELLITE_TABLES = {
    "address": Table(
        (MEMBER, "address_type_name", "address_type"),
        """member_identifier string, address_type_name string, address_type string,
        rec_type string, address_line_1_text string, address_line_2_text string,
        address_line_3_text string, city_name string, state_code string, zip_code string,
        zip_plus4 string, county_fips_code string, country_code string, effective_date date,
        end_date date, priority int, county_number smallint, county_2char_code string,
        source_member_version_key bigint""",
    ),
    "language": Table(
        (MEMBER, "language_use", "language_code"),
        """member_identifier string, language_use string, language_code string, priority int,
        language_source string, source_member_version_key bigint""",
    ),
    "ethnicity": Table(
        (MEMBER, "ethnicity_code"),
        """member_identifier string, ethnicity_code string, ethnicity_name string, priority int,
        source_member_version_key bigint""",
    ),
    "identifier": Table(
        (MEMBER, "id_type_code", "effective_start_date"),
        """member_identifier string, id_type_code string, effective_start_date date,
        id_type_name string, identification_number string, effective_end_date date,
        state_code string, country_code string, source_member_version_key bigint""",
    ),
    "contact": Table(
        (MEMBER, "phone_type_name"),
        """member_identifier string, phone_type_name string, phone_country_code string,
        phone_area_code string, phone_number string, phone_extension string,
        email_address string, source_member_version_key bigint""",
    ),
    "provider": Table(
        (MEMBER, "provider_relationship", "effective_date"),
        """member_identifier string, provider_relationship string, effective_date date,
        expiration_date date, supplier_location_identifier string, supplier_identifier string,
        supplier_network_identifier string, provider_organisation_name string,
        provider_npi string, provider_address_line_1_text string,
        provider_address_line_2_text string, provider_city_name string,
        provider_state_code string, provider_zip_code string, provider_contact_name string,
        provider_phone_number string, provider_phone_extension string, auto_assigned_flag string,
        selection_reason_name string, source_member_version_key bigint""",
    ),
    "attribute": Table(
        (MEMBER, "attribute_name"),
        """member_identifier string, attribute_name string, attribute_value string,
        attribute_source string, source_member_version_key bigint""",
    ),
    "compliance_program": Table(
        (MEMBER, "compliance_program_name", "effective_date"),
        """member_identifier string, compliance_program_name string, effective_date date,
        termination_date date, priority int, compliance_code string, status_code string,
        current_flag string, source_member_version_key bigint""",
    ),
    "other_insurance": Table(
        (MEMBER, "cob_policy_identifier"),
        """member_identifier string, cob_policy_identifier bigint, cob_span_sequence smallint,
        carrier_name string, carrier_code string, coverage_scope_code string,
        policy_alias_identifier string, plan_identifier string, plan_name string,
        benefit_plan_type_code string, priority_code string, primary_payer_flag string,
        secondary_payer_flag string, effective_date date, termination_date date,
        subscriber_name string, subscriber_birth_date date, subscriber_gender_code string,
        source_member_version_key bigint""",
    ),
}

SNAPSHOT_TABLES = {
    "population": Table(
        (*SNAPSHOT_KEY, MEMBER, PLAN, "pub_start_date"),
        """reference_date date, feed_code string, member_identifier string,
        benefit_plan_identifier string, pub_start_date date, pub_end_date date,
        member_benefit_plan_start_date date, member_benefit_plan_end_date date,
        full_scope_flag string, share_of_cost_flag string, direct_member_flag string,
        wellrec_scope string, source_member_version_key bigint""",
    ),
    "published_span": Table(
        (*SNAPSHOT_KEY, *SPAN_KEY),
        """reference_date date, feed_code string, member_identifier string,
        benefit_plan_identifier string, member_benefit_plan_start_date date,
        member_benefit_plan_end_date date, member_status_code string, medicare_status_code string,
        maintenance_type_code string, cin_identifier string, aid_code string,
        afs_format_code string, last_name string, first_name string, middle_name string,
        name_prefix string, name_suffix string, birth_date date, death_date date,
        gender_code string, primary_ethnicity_code string, native_american_alaskan_flag string,
        address_line_1_text string, address_line_2_text string, city_name string,
        state_code string, zip_code string, county_code string,
        mailing_address_line_1_text string, mailing_address_line_2_text string,
        mailing_city_name string, mailing_state_code string, mailing_zip_code string,
        phone_number string, hcp_number string, full_scope_flag string, share_of_cost_flag string,
        ccs_flag string, ccs_start_date date, ccs_end_date date, pcp_organisation_name string,
        pcp_npi string, pcp_address_line_1_text string, pcp_address_line_2_text string,
        pcp_city_name string, pcp_state_code string, pcp_zip_code string, pcp_phone_number string,
        employment_status_code string, direct_member_flag string, wellrec_scope string,
        source_member_version_key bigint, cob_carrier_count int""",
    ),
    "published_language": Table(
        (*SNAPSHOT_KEY, *SPAN_KEY, "language_use_indicator"),
        """reference_date date, feed_code string, member_identifier string,
        benefit_plan_identifier string, member_benefit_plan_start_date date,
        language_use_indicator string, language_code string, source_member_version_key bigint""",
    ),
    "published_other_insurance": Table(
        (*SNAPSHOT_KEY, *SPAN_KEY, "carrier_sequence"),
        """reference_date date, feed_code string, member_identifier string,
        benefit_plan_identifier string, member_benefit_plan_start_date date,
        carrier_sequence smallint, payer_responsibility_code string, cob_policy_identifier string,
        coordination_of_benefits_code string, coverage_scope_code string, cob_effective_date date,
        cob_termination_date date, carrier_name string, source_member_version_key bigint""",
    ),
}

CONFORMED_TABLES = CORE_TABLES | SATELLITE_TABLES
TABLES = CONFORMED_TABLES | SNAPSHOT_TABLES
