"""Predefined approximate queries that run directly on the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterline.conform.model import build_source_model
from rosterline.defaults import REPORT_DAY
from rosterline.estimates import sketches
from rosterline.sources.extract import Extract
from rosterline.sources.scratch import new_folder, store_table

# Source columns that jobs use as join and grouping keys.
KEY_COLUMNS = (
    ("member_detail", "member_hcc_id"),
    ("plan_selection", "member_hcc_id"),
    ("member_other_id", "identification_number"),
    ("member_provider", "supplier_hcc_id"),
)


def approx_members_by_plan_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct members per plan and start year, with totals, from stored sketches."""
    member_sketches = sketches.build_member_sketches(
        Extract(spark, sf_dir).table("plan_selection")
    )
    stored_sketches = store_table(
        member_sketches, f"{new_folder(spark, 'sketches')}/members_by_plan_year"
    )
    return sketches.estimate_member_counts(stored_sketches)


def approx_span_length_quantiles(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Estimate the quartiles and tail percentiles of closed span lengths for each plan."""
    return sketches.span_length_percentiles(
        build_source_model(spark, sf_dir, as_of).span
    )


def approx_frequent_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hot keys (>= 0.5% of a source): holding accounts, placeholder IDs, top suppliers."""
    extract = Extract(spark, sf_dir)
    return sketches.find_frequent_values(
        {column_ref: extract.table(column_ref[0]) for column_ref in KEY_COLUMNS}
    )
