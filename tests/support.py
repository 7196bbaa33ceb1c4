"""Test helpers for building small extracts, comparing results and inspecting query plans."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rosterline.operators import lanes
from rosterline.session import changed_settings
from rosterline.sources.schemas import SOURCE_SCHEMAS
from rosterline.sources.scratch import materialize

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

# Join keys of lookup, config and report tables, which don't grow with members or suppliers.
SMALL_TABLE_KEYS = {
    "hcp_number",
    "language_domain_code",
    "description",
    "reference_date",
    "feed_code",
    "entity_name",
    "interchange",
}

# High enough for the refresh plan with the most scans, or for any two of its loads at once.
MAX_CONCURRENT_SCANS = 10


def create_arrow_table(ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Create an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    columns = (column.split() for column in ddl.split(","))
    schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in columns)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    assert all(row.keys() <= set(schema.names) for row in records)
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def write_extract(extract_dir: Path, **tables: list[Mapping]) -> str:
    """Write every source table as Parquet. Tables that are not provided are written empty."""
    extract_dir.mkdir(exist_ok=True)
    for name, ddl in SOURCE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(ddl, tables.get(name, [])),
            extract_dir / f"{name}.parquet",
        )
    return str(extract_dir)


def run_sql(sql: str, extract_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL on an extract in DuckDB and return the (name, Spark type) columns and the rows."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{extract_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
        return [
            (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in dtypes
        ], result.fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count each distinct row for order-independent comparison, rounding floats to 9 places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert actual == expected, f"unexpected: {unexpected[:3]}; missing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, extract_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    columns, rows = run_sql(sql, extract_dir)
    assert actual.dtypes == columns
    assert_same_rows(actual, rows)
    return len(rows)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans(file_format: str = "parquet") -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written as `file_format` within the block."""
    plans = []
    original_write = getattr(DataFrameWriter, file_format)

    def capture_plan_and_write(writer: DataFrameWriter, *args: object) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args)

    with patch.object(DataFrameWriter, file_format, capture_plan_and_write):
        yield plans


def get_broadcast_join_keys(
    spark: SparkSession, query: Callable[..., DataFrame], extract_dir: str
) -> set[str]:
    """Return the join keys of the query's planned broadcast joins when no member is a hot key."""
    with (
        changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}),
        changed_settings(spark, {"spark.sql.shuffle.partitions": 2}),
        patch.object(lanes, "CROWD", 1_000_000),
        written_plans() as parquet_plans,
        written_plans("text") as text_plans,
    ):
        materialize(query(spark, extract_dir))
    join_keys = re.findall(
        r"BroadcastHashJoin \[(.*?)\]", "".join(parquet_plans + text_plans)
    )
    return set(re.findall(r"(\w+)#", " ".join(join_keys)))


def count_peak_concurrent_scans(
    spark: SparkSession, query: Callable[..., DataFrame], extract_dir: str
) -> int:
    """Return the peak file scan count across a query's concurrent writes, without skew handling."""
    active_scans = []
    totals = []
    original_write = DataFrameWriter.parquet

    def count_scans_and_write(writer: DataFrameWriter, *args: object) -> None:
        scan_count = (
            writer._df._jdf.queryExecution().sparkPlan().toString().count("FileScan")
        )
        active_scans.append(scan_count)
        totals.append(sum(active_scans))
        original_write(writer, *args)
        active_scans.remove(scan_count)

    with (
        changed_settings(spark, {"spark.sql.shuffle.partitions": 2}),
        patch.object(lanes, "CROWD", 1_000_000),
        patch.object(DataFrameWriter, "parquet", count_scans_and_write),
    ):
        materialize(query(spark, extract_dir))
    return max(totals)
