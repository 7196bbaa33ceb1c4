"""Write lossless CSV extracts and ingest them as typed tables.

Nulls are written as empty fields and empty strings as quoted empty fields. Whitespace, quotes and
line breaks in values are preserved. Multiline CSV is not splittable (one task reads each file), so
a large extract must be delivered as multiple files.
"""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

RAW_RECORD = "raw_record"
ACCEPTED, QUARANTINED = "ACCEPTED", "QUARANTINED"

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to NUL, and NUL characters next to a quote would be dropped.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class IngestResult(NamedTuple):
    """Accepted typed rows, and malformed records with their raw text and any parsed fields."""

    accepted: DataFrame
    quarantined: DataFrame


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as CSV that round-trips through ``ingest_delimited``."""
    df.write.options(**CSV_OPTIONS).csv(path)


def ingest_delimited(
    spark: SparkSession, path: str, schema: str, output_path: str
) -> IngestResult:
    """Load CSV files with an explicit schema and quarantine malformed records.

    The files are parsed once. Both outputs are written as Parquet to the new directory
    ``output_path``, in the partitions ``outcome=ACCEPTED`` and ``outcome=QUARANTINED``. Raises if a
    header does not match the schema.
    """
    parsed_df = (
        spark.read.schema(f"{schema}, {RAW_RECORD} string")
        .options(**CSV_OPTIONS, multiLine=True, enforceSchema=False)
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_RECORD)
        # Empty strings are read as null by default. A sentinel that never occurs preserves them.
        .option("nullValue", uuid4().hex)
        .csv(path)
    )
    outcome = when(col(RAW_RECORD).isNull(), ACCEPTED).otherwise(QUARANTINED)
    classified_df = parsed_df.withColumn("outcome", outcome)
    classified_df.write.partitionBy("outcome").parquet(output_path)

    stored_df = spark.read.schema(classified_df.schema).parquet(output_path)
    accepted_df, quarantined_df = (
        stored_df.filter(col("outcome") == status).drop("outcome")
        for status in (ACCEPTED, QUARANTINED)
    )
    return IngestResult(accepted_df.drop(RAW_RECORD), quarantined_df)
