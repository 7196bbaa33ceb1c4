"""Derive metadata and plain-text records from web archive (WARC 1.1) responses.

A record is a binary value holding its header and block, without the two CRLFs that follow it in a
file. Python only parses responses; ids, digests, JSON and new records use Spark column expressions.
"""

import gzip
from collections.abc import Iterator, Mapping, Sequence
from io import BytesIO
from itertools import batched
from string import ascii_uppercase, digits
from uuid import NAMESPACE_URL

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)
from pyspark.sql.types import StructType

from rosterline.functions import ColumnOrName
from rosterline.llm.columns import (
    pack_passthrough_columns,
    evaluate_once,
    with_struct_fields,
    explode_structs,
)
from rosterline.llm.responses import RESPONSE_SCHEMA, read_response, split_records
from rosterline.llm.workers import Columns, make_batch_udf, ship_library

LINE_END = "\r\n"
GZIP_MAGIC = b"\x1f\x8b"
RECORDS_PER_BATCH = 256

RESULT_COLUMNS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "source_block_digest",
    "source_payload_digest",
    "digests_match",
    "problem",
    "block_digest",
    "record",
)


def digest(content: ColumnOrName) -> Column:
    """Compute the conventional WARC digest: base32-encoded SHA-1 with a ``sha1:`` prefix."""

    def to_base32(hex_digest: Column) -> Column:
        groups = [
            conv(substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 41, 10)
        ]
        base32hex = concat(*[lpad(group, 8, "0") for group in groups])
        return translate(
            base32hex, digits + ascii_uppercase[:22], ascii_uppercase + digits[2:8]
        )

    return concat(lit("sha1:"), evaluate_once(sha1(content), to_base32))


def record_id(name: Column) -> Column:
    """Build a name-based (version 5) UUID, so ids are deterministic across task retries."""

    def format_uuid(hex_digest: Column) -> Column:
        variant = translate(
            substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
        )
        a, b, c, d, e = (
            hex_digest.substr(*span)
            for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        )
        return format_string("<urn:uuid:%s-%s-5%s-%s%s-%s>", a, b, c, variant, d, e)

    return evaluate_once(
        sha1(concat(lit(NAMESPACE_URL.bytes), name.cast("binary"))), format_uuid
    )


def warc_record(headers: Mapping[str, ColumnOrName], block: Column) -> Column:
    """Serialize a record with the given headers plus Content-Length. Null headers are omitted."""
    lines = [
        concat(lit(f"{name}: "), regexp_replace(value, "[\r\n]", " "))
        for name, value in headers.items()
    ]
    content_length = format_string(
        f"Content-Length: %d{LINE_END * 2}", octet_length(block)
    )
    header = concat_ws(LINE_END, lit("WARC/1.1"), *lines, content_length)
    return concat(header.cast("binary"), block.cast("binary"))


def build_derivatives(df: DataFrame, record: str = "record") -> DataFrame:
    """Replace each response with a ``metadata`` record and, if it has text, a ``conversion`` record.

    Both refer to the response and copy its date and target URI. The metadata record references the
    conversion, and its JSON holds all WARC and HTTP headers, the response's digests (declared, or
    computed if missing), whether they match the content, and the page's title and links.
    ``RESULT_COLUMNS`` lists the output columns.

    Successful HTML and plain-text responses are converted in full; empty ones yield empty text. A
    null or unparseable record yields only a metadata record, with the error in ``problem``.
    Other record types are dropped. Duplicate responses produce identical duplicate records,
    and empty input gives empty output. No shuffle is required.
    """
    fields = StructType.fromDDL(RESPONSE_SCHEMA).names

    def parse_batch(records: Sequence[bytes | None]) -> Columns:
        parsed = list(map(read_response, records))
        return {name: [response.get(name) for response in parsed] for name in fields}

    packed = pack_passthrough_columns(df, [record, *RESULT_COLUMNS], source=record)
    responses = with_struct_fields(
        packed, make_batch_udf(df.sparkSession, parse_batch, RESPONSE_SCHEMA)("source")
    )
    source_id = coalesce("record_id", sha1("source"), lit(""))
    responses = responses.filter(
        "coalesce(warc_type, 'response') = 'response'"
    ).withColumns(
        {"refers_to": col("record_id"), "origin": source_id}
        | {f"source_{name}": col(name) for name in ("block_digest", "payload_digest")}
    )

    def derive_id(warc_type: str) -> Column:
        return record_id(concat(lit(f"{warc_type}:"), "origin"))

    def build_record_struct(
        warc_type: str, media_type: str, block: Column, concurrent_to: Column
    ) -> Column:
        columns = {
            "warc_type": lit(warc_type),
            "record_id": derive_id(warc_type),
            "media": lit(media_type),
        }
        columns |= {"block": block, "sibling": concurrent_to}
        return struct(*[value.alias(name) for name, value in columns.items()])

    conversion_id = when(col("text").isNotNull(), derive_id("conversion"))
    metadata_json = to_json(
        struct(*[name for name in fields if name not in ("warc_type", "text")])
    )
    record_structs = array(
        build_record_struct(
            "metadata", "application/json", metadata_json, conversion_id
        ),
        build_record_struct(
            "conversion", "text/plain; charset=utf-8", col("text"), lit(None)
        ),
    )
    derived = explode_structs(responses, record_structs).filter("block IS NOT NULL")
    headers = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "sibling",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "media",
    }
    return (
        derived.withColumn("block_digest", digest("block"))
        .withColumn("record", warc_record(headers, col("block")))
        .select("row.*", *RESULT_COLUMNS)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under a path into one (path, record) row per record.

    Each task holds a whole raw file in memory and decompresses it in small batches of records.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(*batch.columns):
                buffer = BytesIO(content.as_py())
                stream = (
                    gzip.open(buffer)
                    if buffer.getvalue().startswith(GZIP_MAGIC)
                    else buffer
                )
                for records in batched(split_records(stream), RECORDS_PER_BATCH):
                    yield pa.record_batch(
                        {"path": pa.repeat(file_path, len(records)), "record": records}
                    )

    ship_library(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(extract_records, "path string, record binary")


def write_records(df: DataFrame, path: str, record: str = "record") -> None:
    """Write one gzipped WARC file per partition to a new directory, committed as a whole."""
    records = df.select(col(record).cast("string")).dropna()
    records.write.text(path, compression="gzip", lineSep=LINE_END * 2)
