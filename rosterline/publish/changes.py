"""Change sets that a recipient applies to update one population to the next."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from rosterline.codes import MEMBER, PLAN
from rosterline.operators.reshape import align_versions

CHANGE_KEY = ("feed_code", MEMBER, PLAN, "pub_start_date")

# Columns compared for change detection.
COMPARED_COLUMNS = (
    "pub_end_date",
    "full_scope_flag",
    "share_of_cost_flag",
    "direct_member_flag",
    "wellrec_scope",
)


def population_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per added, dropped or changed key, listing the changed columns."""
    before, after = col("before"), col("after")
    changed_columns = concat_ws(
        ",",
        *[
            when(~before[name].eqNullSafe(after[name]), name)
            for name in COMPARED_COLUMNS
        ],
    )
    change_type = (
        when(before.isNull(), "ADD").when(after.isNull(), "DROP").otherwise("CHANGE")
    )
    return (
        align_versions(old_df, new_df, CHANGE_KEY, COMPARED_COLUMNS)
        .filter(~before.eqNullSafe(after))
        .select(
            *CHANGE_KEY,
            change_type.alias("change_type"),
            before["pub_end_date"].alias("old_end_date"),
            after["pub_end_date"].alias("new_end_date"),
            when(change_type == "CHANGE", changed_columns).alias("changed_columns"),
        )
    )


def write_change_sets(changes: DataFrame, path: str) -> DataFrame:
    """Write the changes to a new path, partitioned by feed, and return the stored rows."""
    changes.write.partitionBy("feed_code").parquet(path)
    stored_df = changes.sparkSession.read.schema(changes.schema).parquet(path)
    return stored_df.fillna({"feed_code": ""}).select(*changes.columns)
