"""Generate a small random extract from edge-case values.

All names, numbers and addresses are synthetic, and much of the text is deliberately malformed.
The value pools are small so that ties, boundary values, nulls and shared values are common.
"""

from datetime import date, datetime, timedelta
from random import Random

from rosterline.sources.schemas import SOURCE_SCHEMAS

LONG_TEXT = "Wellness and Recovery 𝔘ñï " * 24
TEXTS = [None, "", "  ", "Y", "N", " a ", "-", " - ", "ZQ", " ZQ", "é𝔘", LONG_TEXT]
TEXTS += ["\tb", "\xa0c\xa0", 'say "x", \\', "two\nlines\r\n", "\\N"]
NUMBERS = [None, "", " ", "7", " +12 ", "-3", "007", "1.0", "x", "4\n", "\t5"]
NUMBERS += ["32768", "2147483648"]
SENTINEL_DATES = [datetime(year, 1, 1) for year in (1753, 1800, 2999, 3000, 3000)]
SENTINEL_DATES += [
    datetime(9999, 12, 31),
    datetime(3000, 1, 1, 5),
    datetime(1899, 12, 31, 23),
]
BOUNDARY_DATES = [datetime(1900, 1, 1), datetime(2100, 1, 1), datetime(2100, 1, 1, 8)]
TRANSITION_DATES = [datetime(2025, month, 1) for month in (1, 3, 6, 9)]
TRANSITION_DATES += [datetime(2026, month, 1) for month in (1, 3, 8, 9, 10)] + [
    datetime(2023, 5, 1)
]

PLANS = ["MCAL001"] * 4 + [
    " MCAL001",
    "MCAL011",
    "WR002",
    "KID004",
    "mcal001",
    "",
    None,
    LONG_TEXT,
]
HCPS = ["501", " 501", "502", "503", "602", "605", "512", "999", "", None]
NAMES = [
    "Ana",
    "ANA",
    "Anna",
    "Ane",
    "na",
    "Aña",
    "É𝔘",
    "é𝔘",
    "É",
    " Ana ",
    "Naa",
    "",
    None,
    LONG_TEXT,
]
SUPPLIERS = ["S1", " S1", "S2", "S3", "S4", "", None]
LOCATIONS = ["L1", "L1 ", "L2", "L3", "Pseudo1", " Pseudo2", "pseudo", "", None]
LANGUAGE_CODES = ["L1", " L1", "L2", "L3", "L4", "L5", "", None]
LANGUAGES = ["Alphan", " Alphan", "Betic", "Gammish ", LONG_TEXT, " ", None]
CARRIERS = [
    "Acme_A123_M",
    "Acme_A1",
    "Acme",
    "St. Ann_A1_M",
    "A.B.C_A1_M",
    "__",
    "",
    None,
]
CARRIERS += [f"{LONG_TEXT}_LONGCODE_LONGSCOPE"]


class RandomDataGenerator(Random):
    def pick(self, *values: object) -> object:
        return self.choice(values)

    def moment(self) -> datetime | None:
        if self.random() < 0.25:
            return self.choice([None, None, None, *SENTINEL_DATES, *BOUNDARY_DATES])
        offset_days = self.pick(0, 0, 0, 0, 1, -1, 14, 45, 46, 0.5, 1e-9)
        return self.choice(TRANSITION_DATES) + timedelta(days=offset_days)

    def table(self, source: str, count: int, **columns) -> list[dict]:
        """Generate ``count`` rows for a source, with sequential IDs in the first column.

        ``columns`` maps names to value pools or functions of the partial row; defaults are by type.
        """
        defaults_by_type = {
            "string": TEXTS,
            "timestamp_ntz": lambda row: self.moment(),
            "int": [None, 1, 1, 2],
            "bigint": [None],
            "date": [None, date(2026, 9, 1)],
        }
        (id_column, _), *other_columns = (
            column.split() for column in SOURCE_SCHEMAS[source].split(",")
        )
        columns.setdefault("deleted_flag", ["N"] * 8 + [None, "", "y", "Y ", "Y"])
        rows = []
        for row_id in range(count):
            row = {id_column: row_id}
            for name, data_type in other_columns:
                source = columns.get(name, defaults_by_type[data_type])
                row[name] = source(row) if callable(source) else self.choice(source)
            rows.append(row)
        return rows

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))


def _generate_feeds(rng: RandomDataGenerator) -> list[dict]:
    flag_values = ["N", "N", "N", "", "Y", None]

    def pad_with_nulls(*values: str) -> list[str | None]:
        return [None] * 3 * len(values) + list(values)

    feeds = rng.table(
        "publication_feed",
        12,
        active_flag=["Y"] * 8 + ["N", None],
        file_type=["FULL", "CHANGE", None],
        span_policy=["ALL_SPANS", "MOST_RECENT_SPAN", None],
        eligibility_date_source=["PLAN", "PLAN", "PCP", "PCP", "DENTAL", None],
        eligibility_timeframe_count=[None, 0, 1, 12, 365, -1],
        eligibility_timeframe_qualifier=["DAY", "MONTH", "YEAR", "WEEK", None],
        member_status_filter=pad_with_nulls("A, T", "A,"),
        county_filter=pad_with_nulls("01,02, 05"),
        benefit_plan_filter=pad_with_nulls("MCAL001, KID004,", ""),
        capitation_network_scope=pad_with_nulls("N1,N 2"),
        capitation_supplier_scope=pad_with_nulls("S1,S2,S3"),
        wellrec_county_exception=[None, "02", "02,05"],
        exclude_hcp_list=pad_with_nulls("512, 999"),
        exclude_benefit_plan_list=pad_with_nulls("KID004"),
        include_direct_members_flag=["Y"] * 4 + ["N", "N", "O", "O", None],
        exclude_deceased_flag=flag_values,
        exclude_newborn_flag=flag_values,
        exclude_non_full_scope_flag=flag_values,
        exclude_unmet_soc_flag=flag_values,
        exclude_wellrec_only_flag=flag_values,
        exclude_duplicate_flag=flag_values,
        require_cin_extended_flag=flag_values,
    )
    feed_codes = ["MAIN_M", "007", "", "a/b=c %41", *"ABCDEFGH"]
    feeds = [
        feed | {"feed_code": code} for feed, code in zip(feeds, feed_codes, strict=True)
    ]
    for feed in feeds[:4]:
        feed.update(
            active_flag="Y", include_direct_members_flag="Y", benefit_plan_filter=None
        )
    feeds[0].update(
        {name: None for name in feeds[0] if name.endswith(("_filter", "_scope"))}
    )
    feeds[0].update(span_policy="ALL_SPANS", exclude_wellrec_only_flag="N")
    return feeds


def _generate_load_runs(rng: RandomDataGenerator) -> list[dict]:
    base_times = [
        datetime(2026, 10, 15, 2),
        datetime(2026, 9, 1),
        datetime(2026, 3, 8, 1, 59, 59),
    ]

    def generate_run_timestamp(row: dict) -> datetime:
        return rng.choice(base_times) + timedelta(seconds=rng.pick(0, -0.1, 0.2, 7200))

    runs = rng.table(
        "load_run",
        300,
        entity_name=["hcp", "span", "span", "Span"],
        feed_code=[None, "MAIN_M"],
        started_at=generate_run_timestamp,
        finished_at=lambda row: rng.pick(
            None, generate_run_timestamp(row), generate_run_timestamp(row)
        ),
        status_code=["SUCCEEDED"] * 6 + ["RUNNING", "FAILED", "ABANDONED", "running"],
        rows_loaded_count=[
            None,
            0,
            1,
            3,
            79,
            80,
            100,
            100,
            100,
            120,
            121,
            3200,
            -7,
            2**63 - 1,
        ],
    )
    return [run | {"run_identifier": run["run_identifier"] * 3 - 50} for run in runs]


def generate_edge_case_tables(
    seed: int, num_members: int = 90
) -> dict[str, list[dict]]:
    """Generate all sources, skewed so the first member has about a third of versions and spans."""
    rng = RandomDataGenerator(seed)
    member_ids = [f"M{i:03}" for i in range(num_members)] + ["", "m001", "M𝔘5", "M～0"]

    def generate_member_id(row: dict, hot_key_rate: float = 0.3) -> str | None:
        member_id = (
            member_ids[0] if rng.random() < hot_key_rate else rng.choice(member_ids)
        )
        return rng.pick(*[member_id] * 12, f" {member_id}", f"{member_id}  ", None)

    def generate_sparse_timestamp(row: dict) -> datetime | None:
        return rng.pick(None, None, rng.moment())

    birth_dates = [
        datetime(1990, 2, 3),
        datetime(1990, 2, 3, 4),
        datetime(2001, 1, 1),
    ] * 3
    history = rng.table(
        "member_history",
        num_members * 5,
        member_hcc_id=generate_member_id,
        member_first_name=NAMES,
        member_last_name=NAMES,
        member_birth_date=[*birth_dates, *BOUNDARY_DATES, None, SENTINEL_DATES[0]],
        member_death_date=generate_sparse_timestamp,
        member_status=["Active"] * 4 + ["A", "Terminated", "Pending", "", " A", None],
        hcp_number=HCPS,
        version_exp_date=generate_sparse_timestamp,
    )

    def generate_version_key(row: dict) -> int | None:
        return rng.pick(*[rng.randrange(len(history) + 9)] * 30, None)

    def generate_parent_member_id(row: dict) -> str | None:
        version_key = row["member_history_fact_key"]
        matches_parent = (
            version_key is not None
            and version_key < len(history)
            and rng.random() < 0.9
        )
        mismatched_id = rng.pick(generate_member_id(row, 0), "GONE", None)
        return (
            history[version_key]["member_hcc_id"] if matches_parent else mismatched_id
        )

    foreign_keys = {
        "member_history_fact_key": generate_version_key,
        "member_hcc_id": generate_parent_member_id,
    }
    tables = {
        "member_history": history,
        "plan_selection": rng.table(
            "plan_selection",
            num_members * 12,
            member_hcc_id=lambda row: rng.pick(*[generate_member_id(row)] * 20, "GONE"),
            benefit_plan_hcc_id=PLANS,
        ),
        "postal_address": rng.table(
            "postal_address",
            num_members * 20,
            **foreign_keys,
            supplier_loc_hist_fact_key=[None] * 200 + list(range(40)),
            member_address_type_name=[
                "Residential",
                " Residential",
                "Correspondence Override",
                "",
            ],
            address_type=[None, None, "", "Street Address", " PO Box Address"],
            rec_type=[
                "MEMBER",
                "SUPPLIER_LOCATION_PRACTICE",
                " SUPPLIER_LOCATION_PRACTICE",
                LONG_TEXT,
            ],
            address_line=[
                "1 Elm St",
                "1 ELM ST",
                "2 Él Rd",
                "2 éL RD",
                "3 Oak*Way",
                LONG_TEXT,
                None,
            ],
            address_line_2=[None, "", "Unit 1", "UNIT 1", LONG_TEXT],
            zip_code=["00111", "00111-2222", "00222", "00333", " -", None],
        ),
        "member_detail": rng.table(
            "member_detail",
            num_members * 60,
            **foreign_keys,
            detail_kind=["LANGUAGE", "ETHNICITY", "CONTACT", "UDT", "UDT"],
            spoken_lang=[*LANGUAGES, None, None, None],
            written_lang=LANGUAGES,
            language_domain_code=[*LANGUAGE_CODES, "L9"],
            ethnicity_code=["E1", " E1", "E2", "0123456789a", "0123456789b", "", None],
            phone_type_name=[
                "Home phone number",
                "Mobile ",
                "Work Phone Number",
                "Fax",
                "TTY",
                "",
            ],
            phone_area_cd=["555", "555", " 555", "55", None],
            phone_nbr=["0000000"] * 40
            + [f"01{n:02}" for n in range(60)]
            + ["50100", LONG_TEXT, " "],
            udt_attr_name=[
                "Newborn",
                " Newborn",
                "Duplicate Invalid Record",
                "newborn",
                LONG_TEXT,
                "",
            ]
            + ["Merged Into"] * 3,
            udt_attr_value=lambda row: rng.choice(
                [*member_ids, "GONE", None]
                if row["udt_attr_name"] == "Merged Into"
                else ["TRUE", " true", "FALSE", "False", "false", "TRUE\n", "", None]
            ),
        ),
        "member_other_id": rng.table(
            "member_other_id",
            num_members * 20,
            **foreign_keys,
            id_type_code=[
                "IT002",
                "IT002",
                "IT002 ",
                " IT002",
                "IT011",
                "FI",
                "it002",
                None,
            ],
            identification_number=["000"] * 30
            + [f"C{n}" for n in range(120)]
            + [" C1", " ", None],
        ),
        "member_provider": rng.table(
            "member_provider",
            num_members * 25,
            **foreign_keys,
            member_provider_relationship=[
                "PCP",
                "PCP",
                " PCP",
                "DENTAL",
                "PLAN",
                "",
                None,
            ],
            member_provider_current_flag=["Y"] * 8 + ["N", "y", None],
            supplier_hcc_id=SUPPLIERS,
            supplier_location_hcc_id=LOCATIONS,
            supplier_network_hcc_id=["N1", "N2 ", "N3", "", None],
        ),
        "supplier_history": rng.table(
            "supplier_history",
            40,
            record_kind=["SUPPLIER", "LOCATION"],
            supplier_hcc_id=SUPPLIERS,
            supplier_location_hcc_id=LOCATIONS,
        ),
        "compliance_program": rng.table(
            "compliance_program",
            num_members * 8,
            **foreign_keys,
            program_name=[
                "Wellness and Recovery",
                "wellness and recovery",
                LONG_TEXT,
                "",
                None,
            ],
            priority=NUMBERS,
            member_compl_prog_current_flag=["Y"] * 6 + ["N", None],
        ),
        "other_insurance": rng.table(
            "other_insurance",
            num_members * 9,
            member_hcc_id=lambda row: generate_member_id(row, 0.1),
            cob_policy_key=[None, 1, 2, 3, 9, 10, 11, 100, -5],
            other_insurance_company_name=CARRIERS,
            version_exp_date=generate_sparse_timestamp,
        ),
    }
    crosswalks = rng.table(
        "code_xwalk",
        40,
        state_hcp_num=[code for code in HCPS if code != "999"],
        county_code=lambda row: rng.pick(
            f"{row['state_hcp_num']}"[-2:] + "N", " 1", None
        ),
        county_no=NUMBERS,
        program=lambda row: rng.pick(
            LONG_TEXT if row["state_hcp_num"] in ("602", "605") else None,
            "Managed Care, formerly Wellness and Recovery",
        ),
        lang_hrp_code=LANGUAGE_CODES,
        lang_description=LANGUAGES,
        lang_x12_code=["AA", " BB", "CC ", " ", None],
        end_date=[
            datetime(3000, 1, 1),
            datetime(2026, 9, 1),
            datetime(2026, 9, 1, 0, 0, 1),
            None,
        ],
    )
    tables["code_xwalk"] = [
        row | {"xwalk_name": rng.pick("COUNTY", "LANGUAGE")} for row in crosswalks
    ]
    tables_with_duplicates = {
        name: rng.with_repeats(rows) for name, rows in tables.items()
    }
    feeds = _generate_feeds(rng)
    tables_without_duplicates = {
        "publication_feed": feeds,
        "load_run": _generate_load_runs(rng),
    }
    return (
        tables_with_duplicates
        | tables_without_duplicates
        | _generate_partner_tables(rng, feeds, tables["plan_selection"])
    )


def _generate_partner_tables(
    rng: RandomDataGenerator, feeds: list[dict], selections: list[dict]
) -> dict[str, list[dict]]:
    """Generate plan selection receipts, rosters with deliberate discrepancies, and feed partners."""
    feed_codes = [feed["feed_code"] for feed in feeds]
    receipts = rng.table(
        "plan_selection_receipt",
        len(selections),
        member_plan_sel_hist_fact_key=[None, *range(len(selections) + 9)],
    )
    roster = []
    for row_id, selection in enumerate(rng.choices(selections, k=len(selections) * 2)):
        start = selection["member_plan_start_date"]
        end = selection["member_plan_end_date"]
        row = {
            "roster_oid": row_id,
            "feed_code": rng.pick(*feed_codes[:3], *feed_codes[:6], None),
            "reference_date": rng.pick(*[date(2026, 9, 1)] * 6, date(2026, 8, 1), None),
            "member_id": selection["member_hcc_id"],
            "plan_id": selection["benefit_plan_hcc_id"],
            "start_date": start and start.date(),
            "end_date": end and end.date() - timedelta(days=rng.pick(1, 1, 1, 0)),
        }
        roster.append(row)
    partners = rng.table(
        "feed_partner", 5, receiver_id=["R1", " R2 ", "not agreed yet", None]
    )
    return {
        "plan_selection_receipt": rng.with_repeats(receipts),
        "recipient_roster": rng.with_repeats(roster),
        "feed_partner": [
            row | {"feed_code": code} for row, code in zip(partners, feed_codes)
        ],
    }
