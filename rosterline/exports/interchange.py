"""Export snapshots as X12 834 interchange files.

A snapshot's members are hash-partitioned into as many interchanges as its size requires, each a
file with its own envelopes and control counts. Loops are rows with sort keys, and a single shuffle
and sort orders each file, so neither a file nor a member is ever materialized as one value.
"""

from collections.abc import Sequence
from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    sort_array,
    split,
    substring_index,
    when,
    xxhash64,
)

from rosterline import codes
from rosterline.codes import MEMBER, PLAN, SNAPSHOT_KEY, SPAN_END, SPAN_START
from rosterline.exports import ControlTotalError, segments
from rosterline.functions.dates import inclusive_end, is_plausible
from rosterline.functions.numbers import total
from rosterline.functions.text import with_default
from rosterline.operators.joins import join_lookup, hint_shuffle_join
from rosterline.operators.ranking import keep_first_per_key, top_k_per_key
from rosterline.operators.reshape import explode_rows, union_all
from rosterline.sources.schemas import SOURCE_SCHEMAS
from rosterline.sources.scratch import store_table, working_tables
from rosterline.sources.tables import SNAPSHOT_TABLES, Table
from rosterline.sources.warehouse import SnapshotId, Warehouse, snapshot_table

# Receivers commonly accept 10,000 members per transaction; leave headroom for hash partition skew.
MEMBERS_PER_FILE = 8000

FILE_KEY = (*SNAPSHOT_KEY, "interchange")
LINES_TABLE = Table(
    FILE_KEY, "value string, reference_date date, feed_code string, interchange int"
)

# Sort keys for the loops in a file. A key that does not apply to a loop is null and sorts first.
LOOP_ORDER = ("section", MEMBER, SPAN_START, PLAN, "loop", "sequence")
HEADER, MEMBERS, TRAILER = range(3)

MEMBER_SNAPSHOT_KEY = (MEMBER, *SNAPSHOT_KEY)
ETHNICITY = "primary_ethnicity_code"

# Manifest metrics that count where a file deviates from its snapshot.
DEVIATION_METRICS = (
    "span_dates_used",
    "placeholder_ends_opened",
    "languages_not_sent",
    "ethnicities_not_sent",
)


def _normalize_coverage_dates(population: DataFrame) -> DataFrame:
    """Return each coverage keyed by its published start, with dates normalized for the recipient.

    Coverages without published dates fall back to the span dates. Placeholder end dates become
    null (open-ended).
    """
    use_span_dates = col("pub_start_date").isNull()
    end = when(use_span_dates, col(SPAN_END)).otherwise(col("pub_end_date"))
    return population.select(
        *MEMBER_SNAPSHOT_KEY,
        PLAN,
        coalesce("pub_start_date", SPAN_START).alias("begin_date"),
        when(is_plausible(end), inclusive_end(end)).alias("end_date"),
        use_span_dates.cast("long").alias("span_dates_used"),
        (~is_plausible(end)).cast("long").alias("placeholder_ends_opened"),
        col("pub_start_date").alias(SPAN_START),
    )


def _count_deviations(
    population: DataFrame, records: DataFrame, languages: DataFrame
) -> DataFrame:
    """Return member rows that sum to ``DEVIATION_METRICS``. Languages need a code to be sent."""
    uncoded_languages = languages.filter("language_code IS NULL").groupBy(
        *MEMBER_SNAPSHOT_KEY
    )
    excess_count = greatest(
        count_distinct(ETHNICITY) - segments.MAX_ETHNICITIES, lit(0)
    )
    metric_dfs = [
        _normalize_coverage_dates(population),
        uncoded_languages.agg(
            count_distinct("language_use_indicator").alias("languages_not_sent")
        ),
        records.groupBy(*MEMBER_SNAPSHOT_KEY).agg(
            excess_count.alias("ethnicities_not_sent")
        ),
    ]
    return union_all(metric_dfs)


def build_member_loops(
    envelopes: DataFrame,
    population: DataFrame,
    records: DataFrame,
    languages: DataFrame,
    policies: DataFrame,
) -> DataFrame:
    """Build each loop's ``text``, snapshot key and sort keys from the four snapshot tables.

    Rows repeated for a member's multiple ethnicities or PCPs are deduplicated into one loop.
    """
    member_key = list(MEMBER_SNAPSHOT_KEY)
    span_key = [*MEMBER_SNAPSHOT_KEY, SPAN_START, PLAN]

    def loop_columns(
        loop_id: str, text: Column, sequence: Column | int = 0
    ) -> list[Column]:
        sequence_col = lit(sequence).cast("int")
        return [
            lit(loop_id).alias("loop"),
            sequence_col.alias("sequence"),
            text.alias("text"),
        ]

    ethnicities = (
        records.select(*member_key, ETHNICITY).dropna(subset=ETHNICITY).distinct()
    )
    top_ethnicities = top_k_per_key(
        ethnicities, member_key, [ETHNICITY], segments.MAX_ETHNICITIES, "place"
    )
    sorted_ethnicities = sort_array(collect_list(ETHNICITY)).alias("ethnicities")
    top_ethnicities = top_ethnicities.groupBy(member_key).agg(sorted_ethnicities)
    members = keep_first_per_key(records, member_key, [SPAN_START]).join(
        hint_shuffle_join(top_ethnicities), member_key, "left"
    )
    member_loops = [
        {"loop": "2000", "text": segments.member()},
        {"loop": "2100C", "text": segments.mailing_address_loop()},
    ]
    language_use = col("language_use_indicator")
    coded_languages = languages.select(
        *member_key, language_use, "language_code"
    ).dropna(subset="language_code")
    coverages = join_lookup(
        _normalize_coverage_dates(population), envelopes, list(SNAPSHOT_KEY)
    )

    pcp_columns = [name for name in records.columns if name.startswith("pcp_")]
    providers = records.select(*span_key, *pcp_columns).dropna(
        how="all", subset=pcp_columns
    )
    pcp_number = row_number().over(Window.partitionBy(*span_key).orderBy(*pcp_columns))
    provider_loop = loop_columns(
        "2310", segments.primary_care_provider_loop(pcp_number), pcp_number
    )
    policy_loop = loop_columns(
        "2320", segments.other_insurance(), col("carrier_sequence")
    )
    loops = [
        members.select(*member_key, explode_rows(member_loops)),
        coded_languages.distinct().select(
            *member_key, *loop_columns("2100A", segments.language(), language_use)
        ),
        coverages.select(*span_key, *loop_columns("2300", segments.coverage())),
        providers.distinct().select(*span_key, *provider_loop),
        policies.distinct().select(*span_key, *policy_loop),
    ]
    return union_all(loops).dropna(subset="text")


def _dealt(df: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Assign each row an interchange number by hashing its member ID."""
    file_ranges = envelopes.select(*SNAPSHOT_KEY, "first", "files")
    interchange_number = col("first") + pmod(xxhash64(MEMBER), "files")
    joined = join_lookup(df, file_ranges, list(SNAPSHOT_KEY))
    return joined.select(
        *df.columns, interchange_number.cast("int").alias("interchange")
    )


def _add_envelopes(
    loops: DataFrame, envelopes: DataFrame, in_production: bool, created_at: datetime
) -> DataFrame:
    """Assign the loops to each snapshot's numbered interchanges, and add headers and trailers.

    Headers and trailers are shuffled as placeholder rows, then filled from per-file window counts.
    """
    body = _dealt(loops, envelopes).withColumn("section", lit(MEMBERS))
    interchange_numbers = expr("sequence(first, first + files - 1)").cast("array<int>")
    placeholders = envelopes.withColumn(
        "interchange", explode(interchange_numbers)
    ).withColumn("section", explode(lit([HEADER, TRAILER])))

    file_window = Window.partitionBy(*FILE_KEY).orderBy(*LOOP_ORDER)
    file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "members": count_if(col("loop") == "2000").over(file_window),
        "loop_segments": with_default(
            F.sum(segments.count_segments("text")).over(file_window), default=0
        ),
    }
    text = (
        when(col("section") == HEADER, segments.header(in_production, created_at))
        .when(col("section") == TRAILER, segments.trailer_segments())
        .otherwise(col("text"))
    )
    return union_all([body, placeholders]).withColumns(totals).withColumn("text", text)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the interchange files under a path, along with its file key."""
    return spark.read.schema(LINES_TABLE.ddl).text(path).fillna({"feed_code": ""})


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Compute each interchange's control totals and ``balanced`` flag from its text.

    An interchange is balanced if every envelope segment appears exactly once and the member and
    segment counts match the declared values.
    """
    elements = split("value", f"[{segments.ELEMENT}{segments.TERMINATOR}]", 4)
    segment_id = substring_index("value", segments.ELEMENT, 1)

    def declared_count(segment: str, position: int) -> Column:
        return F.max(
            when(segment_id == segment, get(elements, position).try_cast("long"))
        )

    member_count = count_if(segment_id == "INS")
    segment_count = count("*") - segments.ENVELOPE_SEGMENTS
    is_balanced = declared_count("QTY", 2).eqNullSafe(member_count) & declared_count(
        "SE", 1
    ).eqNullSafe(segment_count)
    for envelope_segment in ("ISA", "GS", "ST", "SE", "GE", "IEA"):
        is_balanced &= count_if(segment_id == envelope_segment) == 1
    return lines.groupBy(*FILE_KEY).agg(
        member_count.alias("members"),
        count_if(segment_id == "HD").alias("coverages"),
        count_if(segment_id == "COB").alias("other_policies"),
        segment_count.alias("segments"),
        is_balanced.alias("balanced"),
    )


def export_interchanges(
    warehouse: Warehouse,
    snapshots: Sequence[SnapshotId],
    path: str,
    created_at: datetime,
    parties: segments.Parties = segments.Parties(),
    members_per_file: int = MEMBERS_PER_FILE,
    first_control_number: int = 1,
    partners: DataFrame | None = None,
) -> DataFrame:
    """Write the snapshots under ``path/files``, validate them, and return their control totals.

    The totals are read back from the files and saved to ``path/manifest``, along with counts of
    substituted or omitted values. An empty snapshot still gets one interchange without member
    loops, so that its recipient is not left waiting. Each snapshot's interchanges are numbered
    from ``first_control_number``. ``partners`` has a row for each feed with its own parties, and
    ``parties`` supplies defaults for missing values.
    """
    spark = warehouse.spark
    if not snapshots:
        zero_metrics = dict.fromkeys(
            [*DEVIATION_METRICS, "party_defaults_used"], lit(0).cast("long")
        )
        return compute_control_totals(LINES_TABLE.empty(spark)).withColumns(
            zero_metrics
        )
    warehouse.require_complete(*snapshots)
    tables = [warehouse.read_snapshots(entity, snapshots) for entity in SNAPSHOT_TABLES]
    population, records, languages, _ = tables
    member_counts = _aggregate_by_snapshot(population, count_distinct(MEMBER))

    export_plan = snapshot_table(
        spark,
        snapshots,
        is_full_file=[
            warehouse.file_type(snapshot) == codes.FULL_FILE for snapshot in snapshots
        ],
        files=[
            ceil(member_counts.get(snapshot, 1) / members_per_file)
            for snapshot in snapshots
        ],
        first=[first_control_number] * len(snapshots),
    )
    maintenance_type = when(col("is_full_file"), codes.FULL_FILE_MAINTENANCE)
    envelope_columns = segments.party_columns(parties) | {
        "maintenance_type_code": maintenance_type
    }
    if partners is None:
        partners = Table((), SOURCE_SCHEMAS["feed_partner"]).empty(spark)

    with working_tables(spark) as store:
        envelopes = store(
            join_lookup(export_plan, partners, "feed_code").withColumns(
                envelope_columns
            )
        )
        (
            _add_envelopes(
                build_member_loops(envelopes, *tables),
                envelopes,
                parties.in_production,
                created_at,
            )
            .sortWithinPartitions(*FILE_KEY, *LOOP_ORDER)
            .select(*FILE_KEY, "text")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy(*FILE_KEY)
            .text(f"{path}/files")
        )
        deviations = _dealt(
            _count_deviations(population, records, languages), envelopes
        )
        deviations = deviations.groupBy(*FILE_KEY).agg(*map(total, DEVIATION_METRICS))
        manifest = (
            compute_control_totals(read_lines(spark, f"{path}/files"))
            .join(deviations, list(FILE_KEY), "left")
            .join(
                envelopes.select(*SNAPSHOT_KEY, "party_defaults_used"),
                list(SNAPSHOT_KEY),
            )
        )
        totals = store_table(
            manifest.fillna(0, list(DEVIATION_METRICS)), f"{path}/manifest"
        )
    exported_counts = _aggregate_by_snapshot(
        totals.filter("balanced AND members > 0"), F.sum("members")
    )
    if exported_counts != member_counts:
        raise ControlTotalError(
            f"Balanced files in {path} hold {exported_counts}, not {member_counts}."
        )
    return totals


def _aggregate_by_snapshot(df: DataFrame, agg_expr: Column) -> dict[SnapshotId, int]:
    rows = df.groupBy(*SNAPSHOT_KEY).agg(agg_expr).collect()
    return {
        SnapshotId(reference_date, feed_code): value
        for reference_date, feed_code, value in rows
    }
