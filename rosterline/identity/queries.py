"""Identity resolution queries that run directly on the source tables as of a given date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterline.conform.model import build_source_model
from rosterline.defaults import REPORT_DAY
from rosterline.identity import clusters
from rosterline.identity.linkage import link_persons
from rosterline.identity.near_names import find_duplicate_candidates
from rosterline.sources.scratch import new_folder


def identity_clusters(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Cluster member records linked directly or transitively by shared client numbers."""
    return clusters.cluster_by_client_number(build_source_model(spark, sf_dir, as_of))


def household_clusters(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Cluster members into households by address and phone, ignoring shelters and placeholders."""
    return clusters.cluster_households(build_source_model(spark, sf_dir, as_of))


def merge_chain_survivors(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Resolve each merged record to its survivor, reporting cycles and dangling references."""
    return clusters.resolve_merge_survivors(build_source_model(spark, sf_dir, as_of))


def duplicate_member_candidates(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Find record pairs with the same birth date and similar names, plus supporting evidence."""
    return find_duplicate_candidates(
        build_source_model(spark, sf_dir, as_of).with_shared("roster")
    )


def probabilistic_member_linkage(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return one golden record per person, using unsupervised probabilistic record linkage."""
    model = build_source_model(spark, sf_dir, as_of).with_shared("roster")
    return link_persons(model, new_folder(spark, "linkage"))
