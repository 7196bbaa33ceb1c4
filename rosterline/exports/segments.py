"""Column expressions for the segments of an X12 834 benefit enrollment (version 5010).

Segment builders return text with one segment per line, built from the columns of a published table.
An optional segment is omitted when its main value is null.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    octet_length,
    replace,
    rpad,
    rtrim,
    transform,
    translate,
    trim,
    when,
)

from rosterline.codes import MEMBER, PLAN
from rosterline.conform.addresses import POSTAL_COLUMNS
from rosterline.functions.text import clean_text, truncate_text, is_listed, with_default

IMPLEMENTATION_VERSION = "005010X220A1"

# The element, component and repetition separators, and the segment terminator.
ELEMENT = "*"
COMPONENT = ":"
REPEAT = "^"
TERMINATOR = "~"
RESERVED_CHARS = ELEMENT + COMPONENT + REPEAT + TERMINATOR + "\r\n\t"

# The default maintenance type code ("change") for records without one.
CHANGE = "001"

# Limits set by the standard on race or ethnicity repetitions per member and on name length.
MAX_ETHNICITIES = 10
NAME_WIDTH = 60


@dataclass(frozen=True)
class Parties:
    """Fallback sender, sponsor and insurer for a feed. The default values are placeholders."""

    sender_id: str = "HEALTHPLAN"
    sponsor_name: str = "SPONSOR"
    sponsor_tax_id: str = "000000000"
    insurer_name: str = "HEALTH PLAN"
    insurer_tax_id: str = "000000000"
    in_production: bool = False


def _value(column: Column | str) -> Column:
    """Sanitize an element value by replacing reserved characters with spaces and trimming."""
    return trim(translate(column, RESERVED_CHARS, " " * len(RESERVED_CHARS)))


def _format_date(column: str) -> Column:
    return replace(col(column).cast("string"), lit("-"))


def _segment(*elements: Column | str, about: str | None = None) -> Column:
    """Join literals and columns. Nulls become empty elements; trailing empty ones are dropped."""
    values = [
        with_default(lit(element).cast("string"), default="") for element in elements
    ]
    text = concat(rtrim(concat_ws(ELEMENT, *values), lit(ELEMENT)), lit(TERMINATOR))
    return text if about is None else _if_not_null(about, text)


def _if_not_null(column: str, value: Column | str) -> Column:
    return when(col(column).isNotNull(), value)


def _join_segments(*segments: Column) -> Column:
    return concat_ws("\n", *segments)


def _date_segment(qualifier: str, column: str) -> Column:
    return _segment(f"DTP*{qualifier}*D8", _format_date(column), about=column)


def _address_segments(prefix: str) -> list[Column]:
    line_1, line_2, city, state, zip_code = (prefix + name for name in POSTAL_COLUMNS)
    return [
        _segment("N3", _value(line_1), _value(line_2), about=line_1),
        _segment("N4", _value(city), _value(state), _value(zip_code), about=city),
    ]


def _maintenance_type() -> Column:
    return with_default("maintenance_type_code", default=CHANGE)


def _control_number() -> Column:
    return lpad(col("interchange").cast("string"), 9, "0")


def party_columns(defaults: Parties) -> dict[str, Column]:
    """Resolve the party columns for ``header`` from a partner row, and count the defaults used.

    Missing or invalid values fall back to the defaults; the receiver falls back to the feed code.
    """

    def null_unless_matches(column: str, pattern: str) -> Column:
        return when(trim(column).rlike(rf"\A{pattern}\z"), trim(column))

    overrides = {
        name: null_unless_matches(name, "[A-Za-z0-9_.-]{2,15}")
        for name in ("sender_id", "receiver_id")
    }
    for party in ("sponsor", "insurer"):
        overrides[f"{party}_name"] = clean_text(_value(f"{party}_name"))
        overrides[f"{party}_tax_id"] = null_unless_matches(
            f"{party}_tax_id", "[0-9]{9}"
        )
    fallbacks = vars(defaults) | {"receiver_id": truncate_text(_value("feed_code"), 15)}
    resolved = {
        name: with_default(value, default=fallbacks[name])
        for name, value in overrides.items()
    }
    return resolved | {
        "party_defaults_used": sum(v.isNull().cast("long") for v in overrides.values())
    }


def count_segments(column: str) -> Column:
    """Count the segments in a text column."""
    return octet_length(column) - octet_length(replace(column, lit(TERMINATOR)))


def header(in_production: bool, created_at: datetime) -> Column:
    """Build the header segments from a row's snapshot, parties, interchange number and totals."""

    def party_segment(entity_code: str, party: str) -> Column:
        truncated_name = trim(truncate_text(_value(f"{party}_name"), NAME_WIDTH))
        return _segment("N1", entity_code, truncated_name, "FI", col(f"{party}_tax_id"))

    sender = col("sender_id")
    receiver = col("receiver_id")
    timestamp = f"{created_at:%Y%m%d*%H%M}"
    group_number = col("interchange")
    action_code = when(col("is_full_file"), "4").otherwise("2")
    return _join_segments(
        _segment(
            f"ISA*00*{'':10}*00*{'':10}*ZZ",
            rpad(sender, 15, " "),
            "ZZ",
            rpad(receiver, 15, " "),
            f"{created_at:%y%m%d*%H%M}*{REPEAT}*00501",
            _control_number(),
            f"0*{'P' if in_production else 'T'}*{COMPONENT}",
        ),
        _segment(
            "GS*BE",
            sender,
            receiver,
            timestamp,
            group_number,
            "X",
            IMPLEMENTATION_VERSION,
        ),
        _segment("ST*834*0001", IMPLEMENTATION_VERSION),
        _segment("BGN*00", _control_number(), f"{timestamp}***", action_code),
        _segment("REF*38", _value("feed_code")),
        _date_segment("007", "reference_date"),
        _segment("QTY*TO", col("members")),
        party_segment("P5", "sponsor"),
        party_segment("IN", "insurer"),
    )


# How many segments ``header`` and ``trailer_segments`` add inside and outside the transaction set.
FRAMING_SEGMENTS, ENVELOPE_SEGMENTS = 8, 4


def trailer_segments() -> Column:
    """Build the trailer segments from a row's interchange number and ``loop_segments`` count."""
    return _join_segments(
        _segment("SE", col("loop_segments") + FRAMING_SEGMENTS, "0001"),
        _segment("GE*1", col("interchange")),
        _segment("IEA*1", _control_number()),
    )


def member() -> Column:
    """Build loops 2000 and 2100A up to the languages: IDs, name, home address and demographics."""
    gender = when(is_listed("gender_code", ("F", "M")), col("gender_code")).otherwise(
        "U"
    )
    ethnicity_codes = transform(
        "ethnicities",
        lambda code: concat(lit(f"{COMPONENT}RET{COMPONENT}"), _value(code)),
    )
    name_columns = (
        "last_name",
        "first_name",
        "middle_name",
        "name_prefix",
        "name_suffix",
    )

    def date_elements(column: str) -> list[Column]:
        return [_if_not_null(column, "D8"), _if_not_null(column, _format_date(column))]

    return _join_segments(
        _segment(
            "INS*Y*18",
            _maintenance_type(),
            "XN",
            col("member_status_code"),
            "*",
            _value("employment_status_code"),
            "*",
            *date_elements("death_date"),
        ),
        _segment("REF*0F", _value(MEMBER)),
        _segment("REF*17", _value("hcp_number"), about="hcp_number"),
        _segment("REF*23", _value("cin_identifier"), about="cin_identifier"),
        _segment("NM1*IL*1", *map(_value, name_columns)),
        _segment("PER*IP**TE", _value("phone_number"), about="phone_number"),
        *_address_segments(""),
        _segment(
            "DMG",
            *date_elements("birth_date"),
            gender,
            "",
            array_join(ethnicity_codes, REPEAT),
        ),
    )


def language() -> Column:
    """Build one language segment of loop 2100A."""
    return _segment(
        "LUI*LE", _value("language_code"), "", col("language_use_indicator")
    )


def mailing_address_loop() -> Column:
    """Build loop 2100C; null if the member has no separate mailing address."""
    return _if_not_null(
        "mailing_address_line_1_text",
        _join_segments(_segment("NM1*31*1"), *_address_segments("mailing_")),
    )


def coverage() -> Column:
    """Build loop 2300: a plan with its inclusive begin and end dates."""
    return _join_segments(
        _segment("HD", _maintenance_type(), "*HLT", _value(PLAN)),
        _date_segment("348", "begin_date"),
        _date_segment("349", "end_date"),
    )


def primary_care_provider_loop(sequence_number: Column) -> Column:
    """Build loop 2310: one of the PCPs for a coverage."""
    npi_elements = [_if_not_null("pcp_npi", "XX"), _value("pcp_npi")]
    return _join_segments(
        _segment("LX", sequence_number),
        _segment(
            "NM1*P3*2", _value("pcp_organisation_name"), "***", *npi_elements, "72"
        ),
        *_address_segments("pcp_"),
        _segment("PER*IC**TE", _value("pcp_phone_number"), about="pcp_phone_number"),
    )


def other_insurance() -> Column:
    """Build loops 2320 and 2330: one of a coverage's other (COB) policies, and its carrier."""
    return _join_segments(
        _segment(
            "COB",
            col("payer_responsibility_code"),
            _value("cob_policy_identifier"),
            col("coordination_of_benefits_code"),
        ),
        _date_segment("344", "cob_effective_date"),
        _date_segment("345", "cob_termination_date"),
        _segment("NM1*IN*2", _value("carrier_name"), about="carrier_name"),
    )
