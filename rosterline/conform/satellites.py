"""Transformations for the nine member satellite (child) tables.

The source copies child rows to every member version and records corrections as new rows with the
same business key. Each load therefore filters to the selected versions, cleans the rows and
deduplicates by key. Keys are compared after cleaning, so that padding cannot create duplicates.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, trim, when

from rosterline.codes import (
    MEMBER,
    MEMBER_ID_PREFIX,
    PO_BOX,
    SOURCE_VERSION_KEY,
    UNKNOWN_PLACEHOLDER,
    UNTYPED_ADDRESS,
    VERSION_KEY,
)
from rosterline.conform.addresses import POSTAL_COLUMNS, clean_postal_columns
from rosterline.conform.core import member_id
from rosterline.conform.crosswalks import language_descriptions
from rosterline.functions import ColumnOrName
from rosterline.functions.dates import cast_to_date, null_implausible_dates
from rosterline.functions.numbers import parse_integer
from rosterline.functions.text import (
    clean_text,
    truncate_text,
    map_codes,
    split_carrier,
    with_default,
)
from rosterline.operators.filters import (
    filter_current_rows,
    drop_soft_deleted,
    filter_required_values,
    version_as_of,
)
from rosterline.operators.joins import (
    join_skewed,
    join_lookup,
    scope_to_version,
    hint_shuffle_join,
)
from rosterline.operators.ranking import keep_first_per_key
from rosterline.sources.tables import SATELLITE_TABLES


def _filter_child_rows(source: DataFrame, members: DataFrame) -> DataFrame:
    return scope_to_version(drop_soft_deleted(source), members)


def _clean_and_deduplicate(
    entity: str,
    child_rows: DataFrame,
    id_column: str,
    columns: Sequence[ColumnOrName],
    by_priority: bool = False,
) -> DataFrame:
    """Select the cleaned ``columns`` and deduplicate by the table's key, keeping the latest row.

    With ``by_priority``, rows are ranked by ascending priority (nulls first), then by recency.
    The member ID comes from the child row, even if its version belongs to a different member.
    """
    version_key = col(SOURCE_VERSION_KEY).alias(VERSION_KEY)
    cleaned = child_rows.select(member_id(), *columns, version_key, id_column)
    order_by = ["priority", desc(id_column)] if by_priority else [desc(id_column)]
    return keep_first_per_key(cleaned, SATELLITE_TABLES[entity].key, order_by).drop(
        id_column
    )


def conform_addresses(
    postal_address: DataFrame, members: DataFrame, hcp: DataFrame
) -> DataFrame:
    """Return each member's preferred address per type, with the county of their plan code."""
    type_name = with_default(
        clean_text("member_address_type_name"), default=UNTYPED_ADDRESS
    )
    columns = [
        type_name.alias("address_type_name"),
        map_codes(trim("address_type"), {PO_BOX: PO_BOX}, default="").alias(
            "address_type"
        ),
        truncate_text("rec_type", 50).alias("rec_type"),
        *clean_postal_columns(),
        clean_text("address_line_3").alias("address_line_3_text"),
        clean_text("zip_4_code").alias("zip_plus4"),
        clean_text("county_code", [UNKNOWN_PLACEHOLDER]).alias("county_fips_code"),
        clean_text("country_code").alias("country_code"),
        null_implausible_dates("eff_date").alias("effective_date"),
        null_implausible_dates("end_date").alias("end_date"),
        "priority",
    ]
    child_rows = _filter_child_rows(postal_address, members)
    addresses = _clean_and_deduplicate(
        "address", child_rows, "address_oid", columns, by_priority=True
    )
    counties = hcp.selectExpr(
        "hcp_number", "county_number", "county_code AS county_2char_code"
    )
    with_hcp = addresses.join(
        hint_shuffle_join(members.select(MEMBER, "hcp_number")), MEMBER
    )
    return join_lookup(with_hcp, counties, "hcp_number").drop("hcp_number")


def stage_languages(language_details: DataFrame, members: DataFrame) -> DataFrame:
    """Filter to the members' rows with a non-blank language and trim the crosswalk code."""
    valid_rows = filter_required_values(
        language_details, one_not_blank=["spoken_lang", "written_lang"]
    )
    code_column = "language_domain_code"
    return _filter_child_rows(valid_rows, members).withColumn(
        code_column, trim(code_column)
    )


def conform_languages(
    language_details: DataFrame,
    members: DataFrame,
    language_crosswalk: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return members' spoken and written languages, preferring crosswalk names to source text."""
    with_descriptions = join_lookup(
        stage_languages(language_details, members),
        language_descriptions(language_crosswalk, now),
        "language_domain_code",
    )
    spoken = clean_text("spoken_lang")
    language_name = coalesce("lang_description", spoken, clean_text("written_lang"))
    columns = [
        when(spoken.isNull(), "WRITTEN").otherwise("SPOKEN").alias("language_use"),
        truncate_text(language_name, 50).alias("language_code"),
        "priority",
        truncate_text("lang_source", 15).alias("language_source"),
    ]
    return _clean_and_deduplicate(
        "language", with_descriptions, "detail_oid", columns, by_priority=True
    )


def conform_ethnicities(ethnicity_details: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per member and ethnicity code."""
    valid_rows = _filter_child_rows(
        filter_required_values(ethnicity_details, not_blank=["ethnicity_code"]), members
    )
    columns = [
        trim("ethnicity_code").alias("ethnicity_code"),
        truncate_text("ethnicity_name", 50).alias("ethnicity_name"),
        "priority",
    ]
    return _clean_and_deduplicate(
        "ethnicity", valid_rows, "detail_oid", columns, by_priority=True
    )


def is_member_identifier() -> Column:
    """Return a predicate that matches source rows with a member identifier type."""
    return col("id_type_code").startswith(MEMBER_ID_PREFIX)


def conform_identifiers(member_other_id: DataFrame, members: DataFrame) -> DataFrame:
    """Return each member's latest identifier per type and start date."""
    valid_rows = filter_required_values(
        member_other_id.filter(is_member_identifier()),
        not_null=["effective_start_date"],
        not_blank=["identification_number"],
    )
    columns = [
        trim("id_type_code").alias("id_type_code"),
        cast_to_date("effective_start_date").alias("effective_start_date"),
        truncate_text("id_type_name", 50).alias("id_type_name"),
        trim("identification_number").alias("identification_number"),
        null_implausible_dates("effective_end_date").alias("effective_end_date"),
        clean_text("state_code").alias("state_code"),
        clean_text("country_code").alias("country_code"),
    ]
    return _clean_and_deduplicate(
        "identifier",
        _filter_child_rows(valid_rows, members),
        "member_other_id_oid",
        columns,
    )


def conform_contacts(contact_details: DataFrame, members: DataFrame) -> DataFrame:
    """Return each member's latest phone number per type. Email-only rows are dropped."""
    phones = filter_required_values(
        contact_details, not_blank=["phone_type_name", "phone_nbr"]
    )
    columns = [
        trim("phone_type_name").alias("phone_type_name"),
        clean_text("phone_country_cd").alias("phone_country_code"),
        clean_text("phone_area_cd").alias("phone_area_code"),
        trim("phone_nbr").alias("phone_number"),
        clean_text("phone_ext_nbr").alias("phone_extension"),
        clean_text("contact_info_email_addr_txt").alias("email_address"),
    ]
    return _clean_and_deduplicate(
        "contact", _filter_child_rows(phones, members), "detail_oid", columns
    )


def conform_assignments(member_provider: DataFrame, members: DataFrame) -> DataFrame:
    """Return one current provider assignment per member, relationship and effective date."""
    current_rows = filter_current_rows(member_provider, "member_provider_current_flag")
    valid_rows = filter_required_values(
        current_rows, ["member_provider_effective_date"]
    )
    relationship = truncate_text(trim("member_provider_relationship"), 50)
    columns = [
        relationship.alias("provider_relationship"),
        cast_to_date("member_provider_effective_date").alias("effective_date"),
        null_implausible_dates("member_provider_expiration_date").alias(
            "expiration_date"
        ),
        *[
            clean_text(f"{prefix}_hcc_id").alias(f"{prefix}_identifier")
            for prefix in ("supplier", "supplier_location", "supplier_network")
        ],
        truncate_text("auto_assigned", 1).alias("auto_assigned_flag"),
        truncate_text("provider_selection_reason_name", 50).alias(
            "selection_reason_name"
        ),
    ]
    return _clean_and_deduplicate(
        "provider",
        _filter_child_rows(valid_rows, members),
        "member_provider_oid",
        columns,
    )


def conform_providers(
    assignments: DataFrame, suppliers: DataFrame, practices: DataFrame
) -> DataFrame:
    """Enrich each assignment with supplier details and the practice address.

    Both directories grow with the data, so neither is broadcast. The joins allow for skew because
    one supplier may account for most assignments.
    """
    addresses = practices.drop("location_version_key").withColumnsRenamed(
        {name: f"provider_{name}" for name in POSTAL_COLUMNS}
    )
    enriched = join_skewed(
        assignments, hint_shuffle_join(suppliers), "supplier_identifier", "left"
    )
    return join_skewed(
        enriched, hint_shuffle_join(addresses), "supplier_location_identifier", "left"
    )


def conform_attributes(attribute_details: DataFrame, members: DataFrame) -> DataFrame:
    """Return the latest value per member and attribute name, even if that value is blank."""
    valid_rows = filter_required_values(attribute_details, not_blank=["udt_attr_name"])
    columns = [
        truncate_text(trim("udt_attr_name"), 150).alias("attribute_name"),
        clean_text("udt_attr_value").alias("attribute_value"),
        truncate_text("udt_name", 20).alias("attribute_source"),
    ]
    return _clean_and_deduplicate(
        "attribute", _filter_child_rows(valid_rows, members), "detail_oid", columns
    )


def conform_programs(compliance_program: DataFrame, members: DataFrame) -> DataFrame:
    """Return one current enrollment per member, compliance program and effective date."""
    current_rows = filter_current_rows(
        compliance_program, "member_compl_prog_current_flag"
    )
    valid_rows = _filter_child_rows(
        filter_required_values(current_rows, ["member_compl_prog_eff_date"]), members
    )
    columns = [
        truncate_text(trim("program_name"), 255).alias("compliance_program_name"),
        cast_to_date("member_compl_prog_eff_date").alias("effective_date"),
        null_implausible_dates("member_compl_prog_term_date").alias("termination_date"),
        parse_integer("priority").alias("priority"),
        clean_text("compliance_code").alias("compliance_code"),
        clean_text("compl_prog_status").alias("status_code"),
        col("member_compl_prog_current_flag").alias("current_flag"),
    ]
    return _clean_and_deduplicate(
        "compliance_program", valid_rows, "compliance_program_oid", columns
    )


def conform_policies(
    other_insurance: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per member and other-insurance policy, with the carrier name parsed.

    Policies are versioned independently and do not reference a member version. They are ranked by
    raw effective timestamp, including sentinel values, and deduplicated before the join to members.
    """
    valid_rows = filter_required_values(
        version_as_of(other_insurance, as_of), ["other_insurance_company_name"]
    )
    latest = keep_first_per_key(
        valid_rows.select("*", member_id()),
        [MEMBER, "cob_policy_key"],
        [desc("effective_date"), desc("member_other_insurance_oid")],
    )
    return join_skewed(
        latest, hint_shuffle_join(members.select(MEMBER)), MEMBER
    ).select(
        MEMBER,
        col("cob_policy_key").alias("cob_policy_identifier"),
        lit(1).cast("smallint").alias("cob_span_sequence"),
        *split_carrier("other_insurance_company_name"),
        truncate_text("cob_policy_id_alias", 300).alias("policy_alias_identifier"),
        clean_text("plan_id").alias("plan_identifier"),
        clean_text("plan_name").alias("plan_name"),
        clean_text("benefit_plan_type_code").alias("benefit_plan_type_code"),
        truncate_text("other_ins_priority_code", 2).alias("priority_code"),
        truncate_text("is_primary", 1).alias("primary_payer_flag"),
        truncate_text("is_secondary", 1).alias("secondary_payer_flag"),
        null_implausible_dates("effective_date").alias("effective_date"),
        null_implausible_dates("termination_date").alias("termination_date"),
        truncate_text("subscriber_name", 200).alias("subscriber_name"),
        cast_to_date("subscriber_dob").alias("subscriber_birth_date"),
        truncate_text("subscriber_gender_code", 1).alias("subscriber_gender_code"),
        lit(None).cast("long").alias(VERSION_KEY),
    )
