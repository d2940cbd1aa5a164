"""Tests for parsing and updating JSON payloads. The malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import METER, history, make_message, sorted_records, values
from wattyard.functions import payload
from wattyard.plans import energy, ingest

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**30), 10**30)
    | st.floats(-1e15, 1e15)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=6,
)
FRAGMENTS = st.sampled_from([*'{}[],:"1- \n\\x', '"a"', ".5", "e2", "null"])


def read(spark, texts, field):
    df = history(spark, [make_message(0, METER, text) for text in texts])
    return values(payload.extract(df, found=field).select("seq", "found"), "found")


def is_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_is_valid_json_accepts_only_single_standard_value(spark):
    valid = ["{}", ' \t{"a":1}\r\n', "null", "0", '"x"', "[1,2]", '{"a":1,"a":2}']
    invalid = [
        None,
        "",
        " ",
        '{"a":',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        "{} x",
        "{}{}",
        "{},2",
        "{}] x",
        "1 2",
        "﻿{}",
    ]
    assert read(spark, valid + invalid, payload.is_valid_json()) == [True] * len(
        valid
    ) + [False] * len(invalid)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(FRAGMENTS, max_size=7).map("".join), min_size=100, max_size=200)
)
def test_is_valid_json_matches_standard_library(spark, texts):
    assert read(spark, texts, payload.is_valid_json()) == [
        is_json(text) for text in texts
    ]


def test_number_parses_numeric_values_and_returns_null_otherwise(spark):
    cases = {
        "1.5": 1.5,
        "-2e3": -2000,
        '"7"': 7,
        '" +.5e1 "': 5,
        "true": 1,
        "false": 0,
        "1e308": 1e308,
    }
    invalid = [
        "null",
        '""',
        '"NaN"',
        '"inf"',
        '"1,5"',
        '"1d"',
        '"0x1p3"',
        '"true"',
        '"1e999"',
        "1e999",
        "[1]",
        "{}",
    ]
    texts = [f'{{"k":{value}}}' for value in [*cases, *invalid]]
    assert read(spark, texts, payload.number("k", default=9.0)) == [*cases.values()] + [
        None
    ] * len(invalid)


def test_default_applies_only_when_top_level_key_is_missing(spark):
    texts = [
        "{}",
        '{"K":1}',
        '{"n":{"k":1}}',
        '[{"k":1}]',
        '{"k":1} x',
        '{"k":1,"k":null}',
        '{"k":null,"k":2}',
    ]
    assert read(spark, texts, payload.number("k", default=9.0)) == [
        9,
        9,
        9,
        9,
        9,
        None,
        2,
    ]


def test_first_number_does_not_fall_back_to_legacy_key_on_zero(spark):
    texts = ['{"a":0,"b":1}', '{"a":null,"b":"2"}', '{"a":"x"}']
    assert read(spark, texts, payload.first_number("a", "b")) == [0, 2, None]


def test_whole_number_truncates_toward_zero_with_64_bit_precision(spark):
    cases = {
        "1.9": 1,
        '"-1.9"': -1,
        '"1e2"': 100,
        "true": 1,
        '"5d"': None,
        "1e19": None,
    }
    cases |= {
        f"{2**63 - 1}": 2**63 - 1,
        f'"{2**53 + 1}"': 2**53 + 1,
        f"{-(2**63)}": -(2**63),
        f"{2**63}": None,
    }
    assert read(
        spark, [f'{{"k":{value}}}' for value in cases], payload.whole_number("k")
    ) == [*cases.values()]


def test_text_extracts_values_as_strings(spark):
    texts = [
        '{"k":" é\\n"}',
        '{"k":""}',
        '{"k":null}',
        '{"k":7}',
        '{"k":[1, "a"]}',
        "{}",
    ]
    assert read(spark, texts, payload.text("k", default="-")) == [
        " é\n",
        "",
        None,
        "7",
        '[1,"a"]',
        "-",
    ]


def test_flag_is_set_only_for_numeric_one_or_true(spark):
    texts = [
        f'{{"k":{value}}}'
        for value in ["1", "1.0", "1e0", "true", "0", "3", '"1"', "null", "[1]"]
    ]
    assert (
        read(spark, [*texts, "{}"], payload.is_flag_set("k"))
        == [True] * 4 + [False] * 6
    )


def test_rejects_sql_injection_in_keys():
    with pytest.raises(ValueError):
        payload.number("k') or true")


def write_payload_keys(spark, texts):
    df = history(spark, [make_message(0, METER, text) for text in texts])
    enriched_df = df.withColumns({"a": F.lit(0.0001), "b": F.lit(None).cast("double")})
    return values(payload.upsert_keys(enriched_df, ["a", "b"], F.lit(True)), "payload")


def test_upsert_keys_preserves_existing_formatting_on_insert(spark):
    assert write_payload_keys(spark, ['{"z": 1.50,"big":1e400} \n', " { } "]) == [
        '{"z": 1.50,"big":1e400,"a":1.0E-4,"b":null}',
        '{"a":1.0E-4,"b":null}',
    ]


def test_upsert_keys_preserves_other_fields_verbatim_on_update(spark):
    other_fields = [
        '"big":1e999',
        f'"long": {"1234567890" * 4}123',
        r'"half":"\ud800"',
        r'"🔋,":["}\",",{"a":[1,2]}]',
    ]
    original = f' {{{other_fields[0]},"a":{{"x":[0,0]}},{other_fields[1]},{other_fields[2]},\n"\\u0062":0,{other_fields[3]}}}'
    assert write_payload_keys(spark, [original]) == [
        "{" + ",".join(other_fields) + ',"a":1.0E-4,"b":null}'
    ]


def test_upsert_keys_removes_duplicate_keys(spark):
    (text,) = write_payload_keys(spark, ['{"x":1,"a":5,"x":"2","n":{"a":null}}'])
    assert json.loads(text, object_pairs_hook=sorted) == [
        ("a", 0.0001),
        ("b", None),
        ("n", [("a", None)]),
        ("x", "2"),
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(
            st.sampled_from("ab}") | st.text(max_size=3), JSON_VALUES, max_size=4
        ),
        min_size=10,
    )
)
def test_upsert_keys_preserves_all_other_values(spark, objects):
    results = write_payload_keys(
        spark, [json.dumps(fields, indent=1) for fields in objects]
    )
    assert [json.loads(text) for text in results] == [
        fields | {"a": 0.0001, "b": None} for fields in objects
    ]


def test_canonical_content_matches_iff_json_values_are_equal(spark):
    groups = [
        ['{"a":100,"b":{"x":1,"y":2}}', '{ "b":{"y":2.0,"x":1}, "skip":3, "a":1e2 }'],
        ['{"a":7}', '{"a":0,"a":7}'],
        ['{"a":15000000000}', '{"a":1.5e10}'],
        ['{"a":12345678.5}', '{"a":1.23456785e7}'],
        ['{"a":[-0.00001]}', '{"a":[-1e-5]}'],
        ['{"a":0}', '{"a":-0.0}', '{"a":0e0}', '{"a":-0e0}'],
        ['{"a":"1.0,"}'],
        ['{"a":"1,"}'],
        ['{"a":{"skip":1}}'],
        ['{"a":{}}'],
        ['{"a":null}'],
        ["{}", '{"skip":1}'],
        ["[1]"],
        ["[ 1]"],
        ["{} x"],
    ]
    rows = [
        make_message(0, METER, text, station=str(group_id))
        for group_id, group in enumerate(groups)
        for text in group
    ]
    actual = set(
        values(
            payload.with_canonical_content(history(spark, rows), ignoring=["skip"]),
            "station_id content",
        )
    )
    assert len(actual) == len({content for _, content in actual}) == len(groups)


def test_enrich_payload_changes_only_energy_fields(spark, awkward_dir):
    original_payloads = dict(
        values(ingest.valid_messages(spark, awkward_dir), "seq payload")
    )
    totals = {
        row.pop("seq"): row
        for row in sorted_records(energy.software_energy_backfill(spark, awkward_dir))
    }
    enriched = sorted_records(energy.enrich_payload(spark, awkward_dir), by="seq")
    assert [row["seq"] for row in enriched] == list(original_payloads)
    for row in enriched:
        energy_fields = {
            key: totals.get(row["seq"], {}).get(key)
            for key in ("sw_calculated_energy", "energy_difference")
        }
        body = json.loads(row["payload"])
        assert {key: row[key] for key in energy_fields} == energy_fields
        assert row["payload_keys"] == (sorted(body) if isinstance(body, dict) else [])
        if row["topic"] == METER:
            assert body == json.loads(original_payloads[row["seq"]]) | energy_fields
            assert len(json.loads(row["payload"], object_pairs_hook=list)) == len(body)
        else:
            assert row["payload"] == original_payloads[row["seq"]]
