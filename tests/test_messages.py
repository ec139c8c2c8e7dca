"""Tests for the lap message wire format. Malformed payloads are synthetic."""

import json
import math
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from stintwise.operators.messages import (
    find_invalid_messages,
    decode_messages,
    profile_message_fields,
    to_lap_documents,
    find_message_errors,
    extract_laps,
)
from stintwise.plans.transport import publish_session_laps
from stintwise.schema import LAP_COLUMNS, LAP_FIELDS, FieldKind
from tests.odd_tables import MALFORMED_PAYLOADS
from tests.support import create_df, get_physical_plan, settings


def create_topic_df(spark, payloads):
    rows = [(offset, 1, payload) for offset, payload in enumerate(payloads)]
    return create_df(spark, rows, "msg_offset bigint, race_id bigint, payload string")


def to_serialized_value(value, kind: FieldKind):
    if kind is FieldKind.DATE:
        return value.isoformat(" ", "milliseconds") if value else "NaT"
    if value is None or (kind is FieldKind.NUMBER and math.isnan(value)):
        return ""
    if kind is FieldKind.CLOCK:
        days, remainder = divmod(timedelta(microseconds=value), timedelta(days=1))
        return f"{days} days {'0' * (remainder < timedelta(hours=10))}{remainder}"
    return value / 1e6 if kind is FieldKind.DURATION else value


def test_published_payloads_match_python_serialization(spark, data_dir):
    laps = pq.read_table(f"{data_dir}/session_laps.parquet").to_pylist()
    expected = [
        (
            lap["race_id"],
            [(key, to_serialized_value(lap[c], kind)) for c, key, kind in LAP_FIELDS],
        )
        for lap in laps
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        published = publish_session_laps(spark, data_dir).collect()

    actual = [
        (row.race_id, json.loads(row.payload, object_pairs_hook=list))
        for row in published
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    for row in published:
        lap = json.loads(row.payload)
        assert row[1:4] == (lap["Driver"], lap["Time"], lap["LapStartDate"])
        numbers = [
            lap[key] for key in ("LapNumber", "LapTime", "PitInTime", "PitOutTime")
        ]
        assert list(row[4:8]) == [
            None if number == "" else number for number in numbers
        ]


def test_is_lap_requires_exactly_one_valid_json_object(spark):
    valid = [
        "{}",
        ' {"Driver": "A"}\r\n',
        '{"Driver": "A", "Driver": "B"}',
        '{"_seal": 1}',
        '{"a": {"b": [1, "}"]}}',
    ]
    invalid = [
        *MALFORMED_PAYLOADS,
        '""',
        "{},{}",
        "{}]",
        "{},{}]",
        "{}}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": "tab\there"}',
        r'{"a": "\q"}',
        '{"a": 1} // note',
        '{},{"_seal": "1"}]',
    ]
    decoded = decode_messages(create_topic_df(spark, valid + invalid)).collect()
    assert {row.payload: row.is_lap for row in decoded} == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


@pytest.mark.parametrize(
    "columns", [["driver", "deleted"], LAP_COLUMNS], ids=["few fields", "all fields"]
)
def test_decoding_fuzzed_payloads_matches_python_json_parser(spark, columns):
    valid_payload = r'{"Driver": "A\\\u00e9", "LapTime": -9.5e1, "Deleted": true, "Extra": {"a": [0, null]}, "Team": "x"}'
    rng, payloads = random.Random(6), []
    for _ in range(5_000):
        payload = valid_payload
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(payload))
            payload = (
                payload[:pos]
                + rng.choice(["", *'{}[]",:\\ \t0.e-+x'])
                + payload[pos + rng.randint(0, 3) :]
            )
        payloads.append(payload)

    def parse_expected(payload):
        try:
            lap = json.loads(payload)
            return (
                True,
                lap.get("Driver"),
                lap["Deleted"] if isinstance(lap.get("Deleted"), bool) else None,
            )
        except ValueError:
            return False, None, None

    decoded = decode_messages(create_topic_df(spark, payloads), columns).collect()
    assert [
        row.payload
        for row in decoded
        if (row.is_lap, row.driver, row.deleted) != parse_expected(row.payload)
    ] == []


def test_type_mismatch_does_not_affect_other_fields(spark):
    payload = r"""{"Deleted": "true", "FreshTyre": 1, "IsInferred": {"Driver": "X"}, "IsAccurate": false,
        "IsPersonalBest": [true, {"Stint": 3}],
        "LapTime": [1], "Stint": true, "TyreLife": " 4 ", "Distance": 1e999, "SpeedI1": 2.5e2, "DriverNumber": 44,
        "TrackStatus": true, "driver": "x", "Sender": {"Team": "X"}, "Compound": "", "DeletedReason": "é\n\""}"""
    lap = (
        extract_laps(create_topic_df(spark, [payload]))
        .drop("msg_offset", "race_id")
        .first()
        .asDict()
    )
    assert {column: value for column, value in lap.items() if value is not None} == {
        "is_accurate": False,
        "tyre_life": 4.0,
        "speed_i1": 250.0,
        "driver_number": "44",
        "track_status": "true",
        "compound": "",
        "deleted_reason": 'é\n"',
    }


def test_every_message_is_either_stored_or_quarantined(spark):
    bad_flag_payloads = [
        '{"Deleted": {"a": 1, "a": 2}, "Driver": "A"}',
        '{"Deleted": 1e999}',
        '{"Deleted": [], "_seal": {}}',
    ]
    bad_flag_payloads += ['{"Deleted": ""}']
    messages = create_topic_df(spark, [*MALFORMED_PAYLOADS, *bad_flag_payloads])
    lap_docs = to_lap_documents(decode_messages(messages)).collect()
    assert (len(lap_docs), find_invalid_messages(messages).count()) == (
        len(bad_flag_payloads),
        len(MALFORMED_PAYLOADS),
    )
    assert lap_docs[0].driver == "A"


def test_message_errors_report_first_matching_reason(spark):
    two_bad_numbers = '{"Driver": " ", "LapNumber": "1", "Stint": true, "Distance": "1d", "LapTime": " "}'
    cases = {
        None: ("empty", None),
        " \t\n": ("empty", None),
        '{"Driver": "A"': ("malformed", None),
        '{"Driver": "", "LapNumber": 1, "LapTime": "1d"}': ("no_lap_key", None),
        '{"Driver": "A", "LapNumber": "nan"}': ("no_lap_key", None),
        two_bad_numbers: ("bad_number", "Distance,Stint"),
    }
    valid_payload = '{"Driver": "A", "LapNumber": 1, "LapTime": null, "Extra": "1d"}'
    errors = find_message_errors(
        create_topic_df(spark, [*cases, valid_payload])
    ).collect()
    assert {row.payload: (row.reason, row.bad_fields) for row in errors} == cases


def test_field_profile_counts_duplicate_key_once_using_last_value(spark):
    profile_df = profile_message_fields(
        create_topic_df(
            spark,
            ['{"Stint": 1, "": [], "Stint": ""}', '{"Stint": null}', '{"Stint": "2"}'],
        )
    )
    assert sorted(profile_df.collect()) == [
        ("", False, 1, 0, 0, 0, 0, 0, 1),
        ("Stint", True, 3, 0, 1, 1, 0, 1, 0),
    ]


def test_filtering_laps_does_not_duplicate_json_parsing(spark):
    laps = extract_laps(
        create_topic_df(spark, ["{}"]).repartition(2), ["driver", "lap_time"]
    )
    assert (
        get_physical_plan(laps.filter("driver = 'A' AND lap_time > 0")).count(
            "StructField(LapTime,"
        )
        == 1
    )


def test_unquoted_number_in_string_field_preserves_formatting(spark):
    literals = ["1.50", "1e2", "-2.0E-1", "44", '"1.5"']
    rows = [(f'{{"Team": 1.50, "Driver" : {literal}}}',) for literal in literals]
    decoded = decode_messages(
        create_df(spark, rows, "payload string"), ["driver"]
    ).collect()
    assert [row.driver for row in decoded] == [
        literal.strip('"') for literal in literals
    ]
