"""Rows of the batch load and the reconciliation report, against plain-Python rules."""

import collections
import os

import brute
import pytest

from moodwire.plans import messages
from moodwire.plans.loads import batch_rows


@pytest.fixture(params=["sf0.01", "odd"])
def table_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _expected_rows(spark, table_dir):
    files = {}
    for r in spark.read.parquet(f"{table_dir}/archive_files.parquet").collect():
        files.setdefault(r.file_id, r.body)
    lex_rows = spark.read.parquet(f"{table_dir}/lexicon.parquet").select("term", "valence", "updated_at").collect()
    lexicon = brute.normalize_lexicon([tuple(r) for r in lex_rows])
    rows = collections.Counter()
    for body in files.values():
        for _, ts, text, channel in brute.parse_payload(body)[2]:
            when = brute.utc_text(ts)
            if text is not None and when is not None:
                rows[(when, channel, text, *brute.score(text, lexicon))] += 1
    return rows


def test_batch_rows_match_plain_python(spark, table_dir):
    files = spark.read.parquet(f"{table_dir}/archive_files.parquet")
    rows, _, _ = batch_rows(files, messages.lexicon_scorer(spark, table_dir))
    got = collections.Counter(tuple(r) for r in rows.collect())
    assert got == _expected_rows(spark, table_dir)


def test_reconciliation_matches_plain_python(spark, table_dir):
    expected = collections.Counter(k[:3] for k in _expected_rows(spark, table_dir).elements())
    actual = collections.Counter((r.timestamp, r.channel, r.text)
                                 for r in spark.read.parquet(f"{table_dir}/sentiment_output.parquet").collect())
    want = {k: (expected[k], actual[k], "missing" if actual[k] < expected[k] else "extra")
            for k in set(expected) | set(actual) if expected[k] != actual[k]}
    got = {(r.timestamp, r.channel, r.text): (r.expected, r.actual, r.status)
           for r in messages.result_reconciliation(spark, table_dir).collect()}
    assert got == want


def test_source_overlap_matches_plain_python(spark, table_dir):
    batch = collections.Counter(k[:3] for k in _expected_rows(spark, table_dir).elements())
    stream = collections.Counter()
    for r in spark.read.parquet(f"{table_dir}/stream_deliveries.parquet").collect():
        for _, ts, text, channel in brute.parse_payload(r.payload)[2]:
            when = brute.utc_text(ts)
            if text is not None and when is not None:
                stream[(when, channel, text)] += 1
    want = {k: (batch[k], stream[k]) for k in set(batch) & set(stream)}
    got = {(r.timestamp, r.channel, r.text): (r.batch_rows, r.stream_rows)
           for r in messages.source_overlap_report(spark, table_dir).collect()}
    assert got == want
