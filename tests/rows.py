"""Source rows for hand-worked cases. All people, places and numbers are made up for the tests.

Each helper gives a row that the loads accept, so that a test states only what it is about.
"""

from datetime import datetime
from itertools import count

from rosterline.eligibility.feeds import BOOLEAN_SETTINGS

_row_ids = count(1000)

at = datetime.fromisoformat


def member(key: int, member_id: str | None = None, **columns) -> dict:
    """Build a member version that is always effective. The member ID defaults to M<key>."""
    row = {"member_history_fact_key": key, "member_hcc_id": member_id or f"M{key}"}
    return row | {"member_status": "Active"} | columns


def selection(
    key: int, start: str, end: str | None = None, plan: str = "MCAL001", **columns
):
    """Build a plan selection row for a coverage span of member M<key>."""
    return {
        "member_plan_sel_hist_fact_key": next(_row_ids),
        "member_hcc_id": f"M{key}",
        "benefit_plan_hcc_id": plan,
        "member_plan_start_date": at(start),
        "member_plan_end_date": end and at(end),
    } | columns


def _make_child_row(id_column: str, key: int, **columns) -> dict:
    """Build a child row of member version <key>, with a higher ID than all earlier rows."""
    row = {
        id_column: next(_row_ids),
        "member_history_fact_key": key,
        "member_hcc_id": f"M{key}",
    }
    return row | columns


def address(
    key: int, line: str = "1 Elm St", type_name: str = "Residential", **columns
) -> dict:
    columns |= {"address_line": line, "member_address_type_name": type_name}
    return _make_child_row("address_oid", key, **columns)


def detail(key: int, kind: str, **columns) -> dict:
    return _make_child_row("detail_oid", key, detail_kind=kind, **columns)


def attribute(key: int, name: str, value: str | None, **columns) -> dict:
    return detail(key, "UDT", udt_attr_name=name, udt_attr_value=value, **columns)


def phone(key: int, kind: str, area_code: str | None, number: str) -> dict:
    return detail(
        key, "CONTACT", phone_type_name=kind, phone_area_cd=area_code, phone_nbr=number
    )


def identifier(
    key: int, number: str, start: str = "2020-01-01", kind: str = "IT002"
) -> dict:
    columns = {"identification_number": number, "effective_start_date": at(start)}
    return _make_child_row("member_other_id_oid", key, id_type_code=kind, **columns)


def assignment(
    key: int,
    start: str,
    location_id: str | None = "L1",
    relationship: str = "PCP",
    **columns,
) -> dict:
    return _make_child_row(
        "member_provider_oid",
        key,
        member_provider_relationship=relationship,
        member_provider_effective_date=at(start),
        member_provider_current_flag="Y",
        supplier_location_hcc_id=location_id,
        **columns,
    )


def policy(
    key: int, policy_key: int | None, termination: str | None = None, **columns
) -> dict:
    return {
        "member_other_insurance_oid": next(_row_ids),
        "member_hcc_id": f"M{key}",
        "cob_policy_key": policy_key,
        "other_insurance_company_name": "Acme_A1_M",
        "termination_date": termination and at(termination),
    } | columns


def county(hcp: str, code: str, program: str | None = None) -> dict:
    return {
        "xwalk_name": "COUNTY",
        "state_hcp_num": hcp,
        "county_code": code,
        "program": program,
    }


def language_entry(
    code: str, name: str, x12_code: str, end: str | None = "3000-01-01"
) -> dict:
    row = {"xwalk_name": "LANGUAGE", "lang_hrp_code": code, "lang_description": name}
    return row | {"lang_x12_code": x12_code, "end_date": end and at(end)}


def feed(code: str = "MAIN_M", **columns) -> dict:
    """Build an active feed config with a 12-month lookback and all optional rules disabled."""
    return {
        "feed_code": code,
        "active_flag": "Y",
        "file_type": "FULL",
        "eligibility_date_source": "PLAN",
        "eligibility_timeframe_count": 12,
        "eligibility_timeframe_qualifier": "MONTH",
        "include_direct_members_flag": "Y",
        **{f"{name}_flag": "N" for name in BOOLEAN_SETTINGS},
    } | columns
