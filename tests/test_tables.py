"""Whole saved tables checked against the plain-Python statement of the rules."""

import collections
import os

import brute
import pytest
from pyspark.sql import functions as F

from moodwire.functions.timefmt import utc_second_text
from moodwire.operators import parse
from moodwire.operators.sessions import conversation_sessions
from moodwire.plans import messages


@pytest.fixture(params=["sf0.01", "odd"])
def table_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_parse_score_and_time_match_plain_python(spark, table_dir):
    deliveries = spark.read.parquet(f"{table_dir}/stream_deliveries.parquet").select("message_id", "payload")
    lex_rows = spark.read.parquet(f"{table_dir}/lexicon.parquet").select("term", "valence", "updated_at").collect()
    lexicon = brute.normalize_lexicon([tuple(r) for r in lex_rows])
    expected, expected_scores, expected_lost = collections.Counter(), collections.Counter(), collections.Counter()
    for r in deliveries.collect():
        lost, kept, rows = brute.parse_payload(r.payload)
        if lost:
            expected_lost[(lost, kept if lost == "tail" else 0)] += 1
        for position, ts, text, channel in rows:
            expected[(r.message_id, position, ts, text, channel, brute.utc_text(ts))] += 1
            if text is not None:
                expected_scores[(r.message_id, position, *brute.score(text, lexicon))] += 1
    parsed = messages.parse_stream_payloads(spark, table_dir)
    got = collections.Counter(tuple(r) for r in parsed.select(
        "message_id", "position", "ts_seconds", "text", "channel",
        utc_second_text(F.col("ts_seconds"))).collect())
    assert got == expected
    scores = collections.Counter(tuple(r) for r in messages.score_sentiment(spark, table_dir)
                                 .select("message_id", "position", "score", "magnitude").collect())
    assert scores == expected_scores
    lost = collections.Counter((r.lost, r.kept if r.lost == "tail" else 0)
                               for r in parse.delivery_rejects(deliveries).collect())
    assert lost == expected_lost


def _brute_sessions(rows, gap):
    by_channel = collections.defaultdict(list)
    for channel, ts, score in rows:
        if channel is not None and ts is not None:
            by_channel[channel].append((round(ts * 1e6), score))
    out = set()
    for channel, items in by_channel.items():
        items.sort()
        current = [items[0]]
        for prev, item in zip(items, items[1:]):
            if item[0] - prev[0] > gap * 1_000_000:
                out.add((channel, current[0][0], current[-1][0], len(current)))
                current = []
            current.append(item)
        out.add((channel, current[0][0], current[-1][0], len(current)))
    return out


def test_sessions_match_plain_python(spark):
    rows = [("a", 0.0, 0.1), ("a", 1800.0, 0.2), ("a", 3600.000001, 0.0), ("a", 86399.5, -1.0),
            ("a", 86400.5, 1.0), ("b", 100.0, 0.0), (None, 5.0, 0.0), ("a", 3600.000001, 0.5)]
    rows += [("c", float(i * 700), 0.0) for i in range(400)]
    df = spark.createDataFrame(rows, "channel string, ts_seconds double, score double")
    got = {(r.channel, int(r.session_start.timestamp() * 1e6 + 0.5),
            int(r.session_end.timestamp() * 1e6 + 0.5), r.messages)
           for r in conversation_sessions(df, 1800).collect()}
    assert got == _brute_sessions(rows, 1800)
