"""Reference directories of suppliers, practice locations and insurance carriers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc, size, trim

from rosterline.codes import PRACTICE_ADDRESS
from rosterline.conform.addresses import POSTAL_COLUMNS, clean_postal_columns
from rosterline.functions.text import (
    carrier_pieces,
    clean_text,
    truncate_text,
    split_carrier,
)
from rosterline.operators.filters import (
    drop_soft_deleted,
    is_unexpired,
    filter_required_values,
)
from rosterline.operators.joins import hint_shuffle_join
from rosterline.operators.ranking import keep_first_per_key


def _get_versions_as_of(
    supplier_history: DataFrame, record_kind: str, id_column: str, as_of: date
) -> DataFrame:
    """Return each supplier's or location's as-of version, with its trimmed ID in ``identifier``.

    These versions have no start date, so the effective one is the first unexpired one to expire.
    """
    unexpired = drop_soft_deleted(supplier_history).filter(
        (col("record_kind") == record_kind) & is_unexpired(as_of)
    )
    valid_versions = filter_required_values(unexpired, not_blank=[id_column])
    return keep_first_per_key(
        valid_versions.withColumn("identifier", trim(id_column)),
        ["identifier"],
        [asc_nulls_last("version_exp_date"), desc("hist_fact_key")],
    )


def build_supplier_directory(supplier_history: DataFrame, as_of: date) -> DataFrame:
    """Return one row per supplier with its name, National Provider Identifier and contact."""
    return _get_versions_as_of(
        supplier_history, "SUPPLIER", "supplier_hcc_id", as_of
    ).select(
        col("identifier").alias("supplier_identifier"),
        truncate_text("supplier_name", 150).alias("provider_organisation_name"),
        clean_text("supplier_npi").alias("provider_npi"),
        truncate_text("supplier_contact_name", 500).alias("provider_contact_name"),
        truncate_text(clean_text("telephone_number"), 34).alias(
            "provider_phone_number"
        ),
        truncate_text(clean_text("telephone_extension"), 7).alias(
            "provider_phone_extension"
        ),
    )


def build_practice_directory(
    supplier_history: DataFrame, postal_address: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per supplier location with its practice address.

    Addresses with a null type take precedence, and ties go to the latest address.
    """
    locations = _get_versions_as_of(
        supplier_history, "LOCATION", "supplier_location_hcc_id", as_of
    )
    candidates = drop_soft_deleted(postal_address).filter(
        trim("rec_type") == PRACTICE_ADDRESS
    )
    addresses = keep_first_per_key(
        candidates,
        ["supplier_loc_hist_fact_key"],
        [col("address_type").isNotNull(), desc("address_oid")],
    ).select(
        col("supplier_loc_hist_fact_key").alias("hist_fact_key"),
        *clean_postal_columns(),
    )
    return locations.join(hint_shuffle_join(addresses), "hist_fact_key", "left").select(
        col("identifier").alias("supplier_location_identifier"),
        col("hist_fact_key").alias("location_version_key"),
        *POSTAL_COLUMNS,
    )


def build_carrier_directory(other_insurance: DataFrame) -> DataFrame:
    """Return each composite carrier name with its parsed fields, to help spot malformed names."""
    valid_policies = filter_required_values(
        drop_soft_deleted(other_insurance), ["other_insurance_company_name"]
    )
    return (
        valid_policies.groupBy(
            col("other_insurance_company_name").alias("company_name")
        )
        .agg(count("*").alias("row_count"))
        .select(
            "company_name",
            size(carrier_pieces("company_name")).alias("piece_count"),
            *split_carrier("company_name"),
            "row_count",
        )
    )
