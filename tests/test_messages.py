"""Stream messages: classification, flattening and dead letters against plain Python."""

import json
import re

import pytest

from rideflow.contract import LOCATION_FIELDS, NUMERIC_FIELDS
from rideflow.operators import messages
from rideflow.sources.tables import read_table
from tests import brute

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def kind(text):
    try:
        value = brute.loads(text)
    except (ValueError, TypeError):
        return "malformed"
    return "object" if isinstance(value, dict) else "not_object"


@pytest.mark.parametrize("table_dir", ["sf01", "odd"])
def test_parse_messages_matches_strict_json(spark, request, table_dir):
    df = read_table(spark, request.getfixturevalue(table_dir), "messages")
    values = {r.msg_offset: r.value for r in df.collect()}
    got = {r.msg_offset: r.kind for r in messages.parse_messages(df).collect()}
    assert got == {k: kind(v) for k, v in values.items()}


# Made-up message texts at the edges of JSON validity.
EDGES = ['{"a":1}', ' {"a":1}\n', '{"a":1} x', '{"a":1}]', '{"a":1}{"b":2}', "[1]", "null", "1", '"s"', "true",
         "", "   ", "{", "{'a':1}", '{"a":NaN}', "NaN", "Infinity", '{"a":1,"a":2}', '{"a":01}', '{"a":1,}',
         '{"a":"\t"}', '{"a":"café \\u00e9"}', "1,0]x", '{"a":1},0] junk',
         '{"a":1},"end-of-text"] junk', '{"a":"end-of-text"}']


def test_parse_edges(spark):
    df = spark.createDataFrame(list(enumerate(EDGES)), "msg_offset bigint, value string")
    got = {r.msg_offset: r.kind for r in messages.parse_messages(df).collect()}
    expected = {i: kind(v) for i, v in enumerate(EDGES)}
    assert got == expected


@pytest.mark.parametrize("table_dir", ["sf01", "odd"])
def test_flatten_events_matches_plain_python(spark, request, table_dir):
    df = read_table(spark, request.getfixturevalue(table_dir), "messages")
    values = {r.msg_offset: r.value for r in df.collect()}
    got = {r.msg_offset: r for r in messages.flatten_events(df).collect()}
    assert set(got) == {k for k, v in values.items() if kind(v) == "object"}
    generated = []
    for offset, row in got.items():
        event = brute.loads(values[offset])
        if "event_id" in event:
            assert row.event_id == brute.text(event["event_id"])
        else:
            assert UUID.match(row.event_id)
            generated.append(row.event_id)
        if "event_ts" in event:
            assert row.event_ts == brute.text(event["event_ts"])
        else:
            assert brute.instant(row.event_ts) is not None
        assert row.event_type == brute.text(event.get("event_type"))
        for name in NUMERIC_FIELDS:
            assert brute.same_number(getattr(row, name), brute.number(event.get(name))), (offset, name)
        for name in LOCATION_FIELDS:
            want = event.get(name)
            have = getattr(row, name)
            if isinstance(want, (dict, list)):
                assert json.loads(have) == want
            else:
                assert have == brute.text(want)
        full = {**event, "event_id": row.event_id if "event_id" not in event else event["event_id"],
                "event_ts": row.event_ts if "event_ts" not in event else event["event_ts"]}
        assert json.loads(row.raw_payload) == full
    given = {brute.text(brute.loads(v).get("event_id")) for v in values.values() if kind(v) == "object"}
    assert len(generated) == len(set(generated)) and not set(generated) & given


def test_dead_letters_keep_exact_text(spark, sf01):
    df = read_table(spark, sf01, "messages")
    values = {r.msg_offset: r.value for r in df.collect()}
    dead = messages.invalid_json_dead_letters(df).collect()
    assert {r.msg_offset for r in dead} == {k for k, v in values.items() if kind(v) != "object"}
    assert all(r.raw_message == values[r.msg_offset] and r.error and r.failed_at for r in dead)
