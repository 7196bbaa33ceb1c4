"""Test fuzzy name matching against brute force, and record linkage against known identities."""

import json
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from rosterline.codes import MEMBER
from rosterline.conform.model import build_source_model
from rosterline.identity import clusters, linkage
from rosterline.identity.match_weights import AGREES, DIFFERS, MISSING
from rosterline.identity.near_names import find_near_name_pairs
from rosterline.operators import lanes
from rosterline.publish.members import outbound_profiles
from rosterline.sources.scratch import materialize
from rosterline.sql_definitions import prepend_dependencies, load_sql
from tests import rows
from tests.rows import at
from tests.support import assert_same_rows, create_df, run_sql

FLAGGED_SQL = """-- uses: load_attribute
SELECT member_identifier FROM load_attribute
WHERE attribute_name = 'Duplicate Invalid Record' AND upper(attribute_value) = 'TRUE'
"""


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(previous[j] + 1, costs[-1] + 1, previous[j - 1] + (x != y))
            )
    return costs[-1]


@pytest.mark.parametrize("crowd", [3, 1000])
def test_near_name_pairs_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(lanes, "CROWD", crowd)
    rng = Random(5)

    def random_name():
        return "".join(rng.choices("aAbÉé𝔘", k=rng.randint(1, 3)))

    birth_dates = [date(1990, 1, 1)] * 3 + [date(1990, 1, 2)]
    people = [
        (random_name(), random_name(), rng.choice(birth_dates)) for _ in range(300)
    ]
    people += [("ab", "a", birth_dates[0])] * 40
    members = [(f"M{i:03}", *person) for i, person in enumerate(people)]
    invalid_members = [("X1", None, "a", birth_dates[0])]
    invalid_members += [(f"X{n}", "a", "a", date(1900, 1, 1)) for n in (2, 3)]

    expected = []
    for a, b in combinations(members, 2):
        distance = sum(
            edit_distance(*(x[i].replace("A", "a") for x in (a, b))) for i in (1, 2)
        )
        if a[3] == b[3] and distance <= 1:
            expected.append((a[0], b[0], a[3], distance))
    schema = f"{MEMBER} string, first_name string, last_name string, birth_date date"
    assert_same_rows(
        find_near_name_pairs(create_df(spark, schema, members + invalid_members)),
        expected,
    )


def test_client_number_clusters_at_most_ten_members(model_of):
    model = model_of(
        member_history=[rows.member(key) for key in range(21)],
        member_other_id=[
            rows.identifier(key, "TEN" if key < 10 else "MORE") for key in range(21)
        ]
        + [
            rows.identifier(0, "TEN", "2021-01-01") | {"member_hcc_id": hcc_id}
            for hcc_id in ("M0", "X")
        ],
    )
    sizes_df = clusters.cluster_by_client_number(model).select("cluster_size")
    assert_same_rows(sizes_df, [(10,)] * 10 + [(1,)] * 11)


def test_agreement_pattern_counts_match_brute_force(spark):
    rng = Random(6)
    fields = linkage.COMPARISON_FIELDS.values()
    keys = [key for field in fields for key in field.keys]

    def random_record():
        values = {}
        for field in fields:
            text = rng.choice(["aa", "aa", "ab", "ba", None])
            values |= {key: text and text[: i + 1] for i, key in enumerate(field.keys)}
        return values

    def get_agreement_level(a, b, keys):
        if None in (a[keys[0]], b[keys[0]]):
            return MISSING
        return DIFFERS + sum(a[key] == b[key] for key in keys)

    records = [random_record() for _ in range(90)]
    expected = np.zeros(linkage.AGREEMENT_LEVEL_COUNTS, dtype=int)
    for a, b in combinations(records, 2):
        expected[*(get_agreement_level(a, b, field.keys) for field in fields)] += 1
    df = create_df(spark, ", ".join(f"{key} string" for key in keys), records)
    assert (linkage.count_agreement_patterns(df) == expected).all()


def test_rule_allowing_missing_value_rejects_conflicting_value(spark):
    keys = [key for field in linkage.COMPARISON_FIELDS.values() for key in field.keys]
    people = [("A", "1", "x"), ("B", "1", None), ("C", "2", "x"), ("D", "2", "y")]
    people += [("E", "3", None), ("F", "3", None), ("G", None, None), ("H", None, None)]
    columns = (MEMBER, "phone_key", "client_key")
    records = [dict.fromkeys(keys) | dict(zip(columns, person)) for person in people]
    df = create_df(
        spark, ", ".join(f"{key} string" for key in [MEMBER, *keys]), records
    )
    rule = dict.fromkeys(linkage.COMPARISON_FIELDS, DIFFERS) | {
        "phone": AGREES,
        "client_number": MISSING,
    }
    links = (
        linkage.find_matching_links(df, [tuple(rule.values())])
        .filter("a <> b")
        .collect()
    )
    assert {"".join(sorted(link)) for link in links} == {"AB", "EF"}


def find_phone_matches(spark):
    """Return the links among 200 synthetic records where only the first and last share a phone."""
    keys = [key for field in linkage.COMPARISON_FIELDS.values() for key in field.keys]
    records = [{MEMBER: f"M{i}", "phone_key": str(i % 199)} for i in range(200)]
    df = create_df(
        spark, ", ".join(f"{key} string" for key in [MEMBER, *keys]), records
    )
    rule = dict.fromkeys(linkage.COMPARISON_FIELDS, DIFFERS) | {"phone": AGREES}
    return linkage.find_matching_links(materialize(df), [tuple(rule.values())]).filter(
        "a <> b"
    )


def test_full_keys_are_compared_only_for_candidate_records(spark):
    links_df = find_phone_matches(spark)
    assert_same_rows(links_df, [("M0", "M199")])
    assert spark.read.parquet(*links_df.inputFiles()).count() == 2


def test_hash_collisions_do_not_create_links(spark, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: original_hash(*columns) % 3)
    assert_same_rows(find_phone_matches(spark), [("M0", "M199")])


def test_singleton_golden_record_keeps_published_client_number_and_phone(model_of):
    keys = range(13)
    model = model_of(
        member_history=[rows.member(key) for key in keys],
        member_detail=[rows.phone(key, "Mobile", "555", "0100") for key in keys],
        member_other_id=[rows.identifier(key, "000") for key in keys]
        + [rows.identifier(key, f"C{key}", "2024-01-01") for key in keys],
    )
    records_df = linkage.build_linkage_records(model)
    assert_same_rows(
        records_df.select("client_key", "phone_key").distinct(), [(None, None)]
    )
    golden_df = linkage.build_golden_records(
        records_df.withColumn("person_id", records_df[MEMBER])
    )
    expected = [(f"M{key}", f"C{key}", "5550100") for key in keys]
    assert_same_rows(
        golden_df.select("person_id", "client_number", "phone_number"), expected
    )
    published_df = outbound_profiles(model).select(
        MEMBER, "cin_identifier", "phone_number"
    )
    assert_same_rows(published_df, expected)


def generate_registrations(rng):
    """Yield (true identity, record) pairs for synthetic families.

    Includes twins, duplicate registrations, a shared shelter address and a placeholder
    client number.
    """

    def random_word():
        return "".join(rng.choices(ascii_lowercase, k=7)).title()

    first_names = [random_word() for _ in range(300)]
    for family in range(700):
        household = {
            "last": random_word(),
            "home": random_word() if family % 15 else "Shelter",
            "phone": random_word(),
        }
        for child in range(rng.randint(1, 4)):
            if child == 0 or rng.random() > 0.05:
                birth_date = at("1950-01-01") + timedelta(days=rng.randrange(25_000))
            client_number = random_word() if rng.random() < 0.97 else "0000"
            person = household | {
                "first": rng.choice(first_names),
                "born": birth_date,
                "number": client_number,
            }
            yield (family, child), person
            if rng.random() < 0.1:
                changes = {
                    "number": random_word(),
                    "home": random_word(),
                    "phone": random_word(),
                }
                changes |= {
                    field: person[field][:-1]
                    for field in [rng.choice(["first", "last"])]
                }
                sampled_changes = {
                    field: value
                    for field, value in changes.items()
                    if rng.random() < 0.3
                }
                yield (family, child), person | sampled_changes


def test_linkage_matches_duplicates_without_merging_relatives(
    spark, model_of, tmp_path
):
    people = list(generate_registrations(Random(8)))
    tables = defaultdict(list, member_history=[rows.member(-1), rows.member(-2)])
    for key, (_, person) in enumerate(people):
        names = {f"member_{part}_name": person[part] for part in ("first", "last")}
        tables["member_history"].append(
            rows.member(key, member_birth_date=person["born"], **names)
        )
        tables["postal_address"].append(
            rows.address(key, person["home"], zip_code="00111")
        )
        tables["member_detail"].append(
            rows.phone(key, "Mobile", "555", person["phone"])
        )
        tables["member_other_id"].append(rows.identifier(key, person["number"]))
    model = model_of(**tables)
    golden_records = {
        row.person_id: row
        for row in linkage.link_persons(model, str(tmp_path)).collect()
    }
    person_by_member = dict(spark.read.parquet(f"{tmp_path}/persons").collect())
    assert {
        person_id: row.member_count for person_id, row in golden_records.items()
    } == Counter(person_by_member.values())
    assert len(person_by_member) == len(people) + 2

    duplicate_keys = [
        key for key in range(1, len(people)) if people[key][0] == people[key - 1][0]
    ]
    matched_keys = [
        key
        for key in duplicate_keys
        if person_by_member[f"M{key}"] == person_by_member[f"M{key - 1}"]
    ]
    link_count = len(person_by_member) - len(golden_records)
    assert len(matched_keys) >= 0.97 * len(duplicate_keys)
    assert len(matched_keys) >= 0.97 * link_count
    for key in matched_keys:
        assert (
            golden_records[person_by_member[f"M{key}"]].last_name
            == people[key][1]["last"]
        )

    weights = json.loads((tmp_path / "weights.json").read_text())["weights"]
    assert weights["birth_date"]["birth_date"] > weights["first_name"]["first_key"] > 0
    assert all(
        levels["differs"] < 0 == levels["missing"] for levels in weights.values()
    )


@pytest.mark.parametrize("extract", ["small_extract", "medium_extract"])
def test_linkage_agrees_with_deterministic_rules_and_manual_flags(
    spark, request, tmp_path, extract
):
    extract_dir = request.getfixturevalue(extract)
    golden_df = linkage.link_persons(
        build_source_model(spark, extract_dir), str(tmp_path)
    )
    person_by_member = dict(spark.read.parquet(f"{tmp_path}/persons").collect())
    candidate_pairs = [
        row[:2]
        for row in run_sql(load_sql("duplicate_member_candidates"), extract_dir)[1]
    ]
    assert (
        sum(person_by_member[a] == person_by_member[b] for a, b in candidate_pairs)
        >= 0.85 * len(candidate_pairs)
        > 0
    )

    candidate_ids = {member for pair in candidate_pairs for member in pair}
    candidate_ids |= {
        row[0]
        for row in run_sql(load_sql("identity_clusters"), extract_dir)[1]
        if row[2] > 1
    }
    candidate_ids |= {
        row[0] for row in run_sql(prepend_dependencies(FLAGGED_SQL), extract_dir)[1]
    }
    linked_ids = {
        member for member, person in person_by_member.items() if member != person
    }
    assert len(linked_ids & candidate_ids) >= 0.9 * len(linked_ids)
    assert golden_df.count() == len(person_by_member) - len(linked_ids)
