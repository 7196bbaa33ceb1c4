"""Incrementally merge inserts, updates and deletes into a stored member table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rosterline.codes import MEMBER, VERSION_KEY
from rosterline.operators.reshape import align_versions
from rosterline.sources.merged_table import UpsertedTable
from rosterline.sources.scratch import materialize

REPORT_COLUMNS = ("member_status_code", "hcp_number", "enrollment_end_date")


def merge_members(table: UpsertedTable, members: DataFrame) -> DataFrame:
    """Sync a stored member table to ``members``, and return the merge action for each member.

    Only changed rows are merged, so rerunning with the same input writes nothing. Entire rows are
    compared, since a new crosswalk can change a member whose version stays the same.
    """
    before, after = col("before"), col("after")
    existing = table.read()
    value_columns = [name for name in existing.columns if name != MEMBER]
    diff = align_versions(existing, members, [MEMBER], value_columns).filter(
        ~before.eqNullSafe(after)
    )
    changes = materialize(diff.select(MEMBER, after))
    table.merge(
        changes.filter(after.isNotNull()).select(MEMBER, "after.*"),
        deletions=changes.filter(after.isNull()),
    )

    action = (
        when(before.isNull(), "INSERT")
        .when(after.isNull(), "DELETE")
        .when(before[VERSION_KEY] != after[VERSION_KEY], "UPDATE")
        .otherwise("KEEP")
    )
    return align_versions(
        existing, table.read(), [MEMBER], [VERSION_KEY, *REPORT_COLUMNS]
    ).select(
        MEMBER,
        action.alias("action"),
        before[VERSION_KEY].alias("old_version_key"),
        after[VERSION_KEY].alias("new_version_key"),
        *[after[name].alias(name) for name in REPORT_COLUMNS],
    )
