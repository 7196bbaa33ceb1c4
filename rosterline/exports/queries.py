"""Predefined exports for an as-of date, each written to a new folder in shared storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterline.defaults import REPORT_DAY, REPORT_FEED
from rosterline.exports import documents
from rosterline.exports.interchange import export_interchanges
from rosterline.plans.cycle import load_and_publish_all
from rosterline.plans.publication import build_draft_snapshot
from rosterline.plans.refresh import create_report_refresh
from rosterline.publish import members
from rosterline.sources.scratch import new_folder


def feed_document_export(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY, feed: str = REPORT_FEED
) -> DataFrame:
    """Export a feed as one JSON document per member, then read back and summarize the output."""
    refresh = create_report_refresh(spark, sf_dir, as_of, feed)
    draft = build_draft_snapshot(refresh)
    child_tables = {
        "spans": draft.dated_spans(),
        "languages": members.outbound_languages(draft.model),
        "policies": members.outbound_policies(draft.model),
    }
    member_docs = documents.build_member_documents(
        members.outbound_profiles(draft.model), child_tables
    )
    output_dir = documents.write_documents(
        member_docs, new_folder(spark, "documents"), refresh.snapshot
    )
    return documents.summarize_documents(documents.read_documents(spark, output_dir))


def enrollment_interchange_export(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Publish every active feed, export it as X12 834 files, and return their control totals."""
    refresh = create_report_refresh(spark, sf_dir, as_of)
    snapshots = load_and_publish_all(refresh)
    output_dir = new_folder(spark, "interchanges")
    partners = refresh.extract.optional_table("feed_partner")
    return export_interchanges(
        refresh.warehouse, snapshots, output_dir, refresh.now, partners=partners
    )
