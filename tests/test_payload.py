"""Acceptance rules of message payloads, case by case and against a plain-Python decoder."""

import json

import brute
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodwire.operators.parse import parsed_messages, rejects, with_parsed

# Payloads below, including the malformed ones, are made up for the test.
G = '{"timestamp":"1700000000.000100","text":"a","channel":"c"}'

# (payload, lost, kept rows)
CASES = [
    (f"[{G},{G}]", None, 2),
    ('[{"timestamp":1700000000.5,"text":"a"}]', None, 1),
    ("[]", None, 0),
    (f"[{G}]]", None, 1),
    ('[{"timestamp":"1","text":1.2.3}]', "payload", 0),
    ('[{"timestamp":"1","text":01}]', "payload", 0),
    ('[{"timestamp":"1","text":12}]', None, 1),
    ('[{"timestamp":"1","text":null}]', None, 1),
    (f"[{G},null,{G}]", "tail", 1),
    (f'[{G},{{"text":"a"}},{G}]', "tail", 1),
    (f'[{G},{{"timestamp":"","text":"a"}},{G}]', "tail", 1),
    (f'[{G},{{"timestamp":"x","text":"a"}}]', "payload", 0),
    (f'[{G},{{"timestamp":"1","text":"a","user":"u"}}]', "payload", 0),
    ('[{"timestamp":"1","text":{"a":1}}]', "payload", 0),
    (f"[{G},5]", "payload", 0),
    (G, "payload", 0),
    ("[{'timestamp':'1','text':'a'}]", "payload", 0),
    (f"[{G},{{", "payload", 0),
    ("null", "payload", 0),
    ("<img>", "payload", 0),
    ("", "payload", 0),
    ('[{"timestamp":"1","text":true}]', "payload", 0),
    ("[null]", "tail", 0),
    (' \n [ {"timestamp" : "1e3", "text":"\\u00e9x"} ] ', None, 1),
]


def _parse(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "message_id long, payload string")
    return with_parsed(df)


def test_fixture_cases(spark):
    parsed = _parse(spark, [c[0] for c in CASES])
    got = {r.message_id: r for r in parsed.select("message_id", "_parsed.*").collect()}
    for i, (payload, lost, kept) in enumerate(CASES):
        row = got[i]
        assert row.lost == lost, payload
        assert len(row.messages) == kept, payload
        if lost == "tail":
            assert row.kept == kept


def test_numbers_as_text_stay_as_written(spark):
    numbers = ["1.50", "1e3", "-0.0", "12345678901234567890", "0"]
    payload = "[" + ",".join(f'{{"timestamp":1.50,"text" : {n},"channel":{n}}}' for n in numbers) + "]"
    quoted = '[{"timestamp":"1","text":"\\"text\\": 1.50, \\"text","channel":"c"}]'
    rows = parsed_messages(_parse(spark, [payload, quoted]), "message_id").orderBy("message_id", "position").collect()
    assert [(r.text, r.channel) for r in rows] == [(n, n) for n in numbers] + [('"text": 1.50, "text', "c")]


def test_values_and_reasons(spark):
    parsed = _parse(spark, ['[{"timestamp":"1700000000.999900","text":12,"channel":"c\\u00e9"}]',
                            f'[{G},{{"timestamp":"x"}}]', f"[{G},null]", "<html>"])
    msgs = {(r.message_id, r.position): r for r in parsed_messages(parsed, "message_id").collect()}
    first = msgs[(0, 0)]
    assert first.ts_seconds == 1700000000.9999 and first.text == "12" and first.channel == "cé"
    reasons = {r.id: (r.lost, r.kept, r.reason) for r in rejects(parsed, "stream", "message_id", "payload").collect()}
    assert reasons[1] == ("payload", 0, "bad_timestamp")
    assert reasons[2] == ("tail", 1, "null_element")
    assert reasons[3] == ("payload", 0, "not_json")
    assert 0 not in reasons


_scalar = st.one_of(st.none(), st.integers(-5, 2_000_000_000), st.text(max_size=6),
                    st.sampled_from(["1700000000.5", " 12 ", "", "  ", "x", "1e3", "NaN", "1.2.3"]))
_element = st.one_of(
    st.none(), st.integers(0, 3),
    st.dictionaries(st.sampled_from(["timestamp", "text", "channel", "user"]), _scalar, max_size=4),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(_element, max_size=4), min_size=1, max_size=8))
def test_matches_plain_decoder(spark, arrays):
    payloads = [json.dumps(a) for a in arrays]
    parsed = _parse(spark, payloads)
    got = {}
    for r in parsed_messages(parsed, "message_id").collect():
        got.setdefault(r.message_id, []).append((r.position, r.ts_seconds, r.text, r.channel))
    lost = {r.message_id: r.lost for r in parsed.select("message_id", "_parsed.lost").collect()}
    for i, p in enumerate(payloads):
        exp_lost, _, exp_rows = brute.parse_payload(p)
        assert lost[i] == exp_lost, p
        assert sorted(got.get(i, [])) == sorted(exp_rows), p


def test_archive_files_count_once(spark):
    from moodwire.operators.parse import parse_archive_files

    body = '[\r\n  {"timestamp": "1.5", "text": "x", "channel": "c"}\r\n]'
    files = spark.createDataFrame([(1, "a/_x.json", body), (1, "a/_x.json", body), (2, "b.json", "")],
                                  "file_id long, path string, body string")
    rows = parse_archive_files(files).collect()
    assert [(r.file_id, r.position, r.text) for r in rows] == [(1, 0, "x")]


@pytest.mark.parametrize("payload", ['{"a": 1}', "[1, 2]", '["a"]'])
def test_non_object_elements_rejected(spark, payload):
    row = _parse(spark, [payload]).select("_parsed.lost").first()
    assert row.lost == "payload"
    assert F is not None
