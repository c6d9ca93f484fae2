"""Export operators on the saved response tables, against the plain-Python rules."""

import collections
import os

import export_brute as B
import pytest

from moodwire.operators import export as X


@pytest.fixture(params=["sf0.01", "odd"])
def responses(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    lists = spark.read.parquet(f"{d}/channel_list_responses.parquet")
    histories = spark.read.parquet(f"{d}/history_responses.parquet")
    return lists, histories, [r.asDict() for r in lists.collect()], [r.asDict() for r in histories.collect()]


def test_directory_and_history_messages(responses):
    lists, histories, lrows, hrows = responses
    assert collections.Counter(tuple(r) for r in X.channel_directory(lists).collect()) == B.directory(lrows)
    got = collections.Counter(tuple(r) for r in X.history_messages(histories, lists).collect())
    assert got == B.history_messages(hrows, lrows)


def test_final_archives(responses):
    lists, histories, lrows, hrows = responses
    got = {(r.team_id, r.channel): (r.export_run_id, [tuple(m) for m in r.messages])
           for r in X.channel_archives(histories, lists).collect()}
    assert got == B.final_archives(hrows, lrows)


def test_merged_history(responses):
    lists, histories, lrows, hrows = responses
    got = {(r.team_id, r.channel_id, r.ts): (r.channel, r.text, r.edited, r.first_seen_at, r.last_seen_at)
           for r in X.merged_history(histories, lists).collect()}
    assert got == B.merged(hrows, lrows)


def test_error_report(responses):
    lists, histories, lrows, hrows = responses
    got = {(r.kind, r.export_run_id, r.team_id, r.error): r.responses
           for r in X.export_error_report(lists, histories).collect()}
    assert got == dict(B.failures(lrows, hrows))


def test_history_reports(spark, responses):
    from moodwire.operators.score import LexiconScorer

    lists, histories, lrows, hrows = responses
    merged = X.merged_history(histories, lists)
    got = {(r.team_id, r.channel_id, r.month, r.mentioned): (r.mentions, r.messages)
           for r in X.mention_counts(merged).collect()}
    assert got == B.mention_counts(hrows, lrows)
    got = {(r.team_id, r.channel_id, r.month): (r.joins, r.joiners) for r in X.channel_join_growth(merged).collect()}
    assert got == B.join_growth(hrows, lrows)
    lexicon = spark.createDataFrame([("good", 1, None)], "term string, valence int, updated_at timestamp")
    starts = LexiconScorer(lexicon)(X.thread_starts(merged), "text")
    got = {(r.team_id, r.channel_id, r.ts): (r.reply_count, r.score is None) for r in starts.collect()}
    assert got == {k: (rc, text is None) for k, (rc, text) in B.thread_starts(hrows, lrows).items()}


def test_edits_and_freshness(responses):
    lists, histories, lrows, hrows = responses
    got = collections.Counter(tuple(r) for r in X.edited_message_report(histories, lists).collect())
    assert got == B.edits(hrows, lrows)
    got = {(r.team_id, r.channel): (r.refreshed_run, r.refreshed_at, r.latest_run, r.stale, r.reason)
           for r in X.archive_freshness(histories, lists).collect()}
    assert got == B.freshness(hrows, lrows)


def test_chunks_rebuild_archives(responses):
    lists, histories, _, _ = responses
    archives = {(r.team_id, r.channel): [tuple(m) for m in r.messages]
                for r in X.channel_archives(histories, lists).collect()}
    chunks = collections.defaultdict(list)
    for r in X.chunk_archives(X.channel_archives(histories, lists), 25).collect():
        assert len(r.messages) <= 25
        chunks[(r.team_id, r.channel)].append((r.chunk, [tuple(m) for m in r.messages]))
    for k, parts in chunks.items():
        parts.sort()
        assert [c for c, _ in parts] == list(range(len(parts)))
        assert [m for _, ms in parts for m in ms] == archives[k]
    assert set(chunks) == set(archives)


def test_export_parse_round_trip_and_partial_rewrite(spark, responses, work_dir):
    from pyspark.sql import functions as F

    from moodwire.operators.parse import parse_archive_files
    from moodwire.sources.tables import read_archive_folder

    lists, histories, _, _ = responses
    archives = X.channel_archives(histories, lists)
    folder = os.path.join(work_dir, "archives")
    X.write_archives(archives, folder)
    files = read_archive_folder(spark, f"{folder}/team_id=*/channel=*/part-*")
    parsed = collections.Counter((r.channel, r.position, r.ts_seconds, r.text)
                                 for r in parse_archive_files(files).collect())
    expected = collections.Counter()
    for r in archives.collect():
        if all(m.timestamp is not None and B._load(m.timestamp) is not None for m in r.messages):
            for i, m in enumerate(r.messages):
                expected[(r.channel, i, float(m.timestamp), m.text)] += 1
    assert parsed == expected
    assert sum(expected.values()) > 0
    first = sorted(os.listdir(folder))
    keep = archives.where(F.col("channel") != F.lit(archives.first().channel))
    X.write_archives(keep.limit(1), folder)
    assert sorted(os.listdir(folder)) == first
    assert read_archive_folder(spark, f"{folder}/team_id=*/channel=*/part-*").count() == archives.count()
