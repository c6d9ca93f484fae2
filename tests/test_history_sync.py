"""Scored history kept in step with the chat, gaps in it, and requests still to be made, against plain Python."""

import datetime as dt
import hashlib
import json
import os
import uuid

import brute
import export_brute as B
import pytest
from pyspark.sql import functions as F

from moodwire.config import new_work_dir
from moodwire.operators import export as X
from moodwire.operators import history_sync as S
from moodwire.operators.backfill import history_gaps, unanswered_texts
from moodwire.operators.hosted import hosted_sentiment
from moodwire.operators.score import LexiconScorer
from moodwire.plans import model_reports
from moodwire.plans.loads import ensure_quarantine_table

LIST = "response_id long, export_run_id long, team_id string, fetched_at timestamp, body string"
HISTORY = "response_id long, export_run_id long, team_id string, channel_id string, fetched_at timestamp, body string"


def day(n):
    return dt.datetime(2026, 3, n)


def epoch(n):
    return f"{(day(n) - dt.datetime(1970, 1, 1)).total_seconds():.6f}"


def run(n, name="general", **texts):
    """A made-up export run of one channel on day ``n``: its list and a history of {day: text}."""
    messages = [{"ts": epoch(int(k[1:])), "text": v} for k, v in texts.items() if k != "more"]
    listing = (n, n, "T1", day(n), json.dumps({"ok": True, "channels": [{"id": "C1", "name": name}]}))
    return listing, (n, n, "T1", "C1", day(n), json.dumps({"ok": True, "messages": messages, "has_more": texts.get("more", False)}))


def frames(spark, *runs):
    return (spark.createDataFrame([h for _, h in runs], HISTORY), spark.createDataFrame([c for c, _ in runs], LIST))


@pytest.fixture
def scorer(spark):
    return LexiconScorer(spark.createDataFrame([("good", 2, day(1)), ("bad", -2, day(1))],
                                               "term string, valence int, updated_at timestamp"))


def new_tables(spark):
    name = f"sync_{uuid.uuid4().hex[:8]}"
    tables = {name: S.SCORED_HISTORY_DDL, f"{name}_absent": S.ABSENT_MESSAGES_DDL, f"{name}_applied": S.APPLIED_HISTORIES_DDL}
    for table, ddl in tables.items():
        ensure_quarantine_table(spark, table, ddl, new_work_dir(spark, table))
    return list(tables)


def rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table).select("ts", "channel", "text", "score").collect())


def test_runs_add_edit_delete_and_rename(spark, scorer):
    first, second = run(10, d5="good", d6="bad", d7="so so"), run(20, "renamed", d5="good", d6="good")
    tables = new_tables(spark)
    assert S.sync_scored_history(spark, *frames(spark, first), scorer, *tables) == 1
    assert [r[2] for r in rows(spark, tables[0])] == ["good", "bad", "so so"]
    assert S.sync_scored_history(spark, *frames(spark, first, second), scorer, *tables) == 1
    now = rows(spark, tables[0])
    assert [r[:3] for r in now] == [(epoch(5), "renamed", "good"), (epoch(6), "renamed", "good")]
    assert now[0][3] == now[1][3] > 0
    assert [(r.ts, r.deleted) for r in spark.table(tables[1]).collect()] == [(epoch(7), True)]
    assert S.sync_scored_history(spark, *frames(spark, first, second), scorer, *tables) == 0
    assert rows(spark, tables[0]) == now


def test_portions_in_any_order_give_the_same_rows(spark, scorer):
    runs = [run(10, d5="good", d6="bad", d7="x"), run(15, d6="bad", d7=None, more=True), run(20, d5="good", d7="back")]
    results = []
    for order in ([runs], [[r] for r in runs], [[r] for r in reversed(runs)]):
        tables = new_tables(spark)
        for portion in order:
            S.sync_scored_history(spark, *frames(spark, *portion), scorer, *tables)
        results.append(rows(spark, tables[0]))
    assert results[0] == results[1] == results[2]
    assert [r[2] for r in results[0]] == ["good", "back"]


def test_only_changed_texts_are_scored(spark, scorer):
    tables, first = new_tables(spark), run(10, d5="good", d6="bad")
    S.sync_scored_history(spark, *frames(spark, first), scorer, *tables)

    def constant(df, text_col):
        return df.withColumn("score", F.lit(9.0)).withColumn("magnitude", F.lit(9.0))

    S.sync_scored_history(spark, *frames(spark, first, run(20, d5="good", d6="new")), constant, *tables)
    assert [r[3] == 9.0 for r in rows(spark, tables[0])] == [False, True]


def gaps(spark, *runs):
    return sorted(((r.gap_start, r.gap_end) for r in history_gaps(*frames(spark, *runs)).collect()), key=lambda g: g[1])


def test_gaps_lie_between_first_pages(spark):
    assert gaps(spark, run(10, d5="a", more=True), run(20, d15="b", more=True)) == [(None, day(5)), (day(10), day(15))]
    assert gaps(spark, run(10, d5="a"), run(20, d10="b", more=True)) == []
    assert gaps(spark, run(10, d5="a"), run(20, more=True)) == [(day(10), day(20))]
    listed_only = run(20)[0], (99, 99, "T1", "C1", day(20), "{}")
    assert gaps(spark, listed_only) == [(None, day(20))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaps_of_saved_histories(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lists, histories = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("channel_list_responses", "history_responses"))
    lrows, hrows = ([r.asDict() for r in t.collect()] for t in (lists, histories))
    newest = {}
    for r in lrows:
        if B.successful_list(r["body"]):
            for c in filter(None, json.loads(r["body"])["channels"]):
                runs = newest.setdefault((r["team_id"], c["id"]), {})
                at = (r["fetched_at"], r["response_id"], c["name"])
                runs[r["export_run_id"]] = min(runs.get(r["export_run_id"], at), at)
    covered = {}
    for h, _, messages in B.counted(hrows, lrows):
        times = [dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(float(m["ts"]) * 1e6)) for m in messages if m.get("ts")]
        start = min(times, default=None) if json.loads(h["body"]).get("has_more") is True else dt.datetime.min
        if start is not None:
            covered.setdefault((h["team_id"], h["channel_id"]), []).append((start, h["fetched_at"]))
    expected = set()
    for key, runs in newest.items():
        horizon, _, name = max(runs.values())
        reached = None
        for start, end in [*sorted(covered.get(key, [])), (horizon, horizon)]:
            start = min(start, horizon)
            if start != dt.datetime.min and (reached is None or reached < start):
                expected.add((*key, name, reached, start))
            reached = end if reached is None else max(reached, end)
    got = [tuple(r) for r in history_gaps(histories, lists).collect()]
    assert set(got) == expected and len(got) == len(expected) > 0


def test_texts_are_requested_once_until_answered(spark):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    answer, failure = '{"documentSentiment":{"magnitude":1,"score":0.5}}', '{"error":{"code":429,"status":"BUSY"}}'
    saved = [(1, sha("done"), day(1), answer), (2, sha("done"), day(2), failure), (3, sha("failed"), day(1), failure),
             (4, sha("failed"), day(2), '{"error":'), (5, sha("half"), day(1), '{"documentSentiment":{"score":"NaN","magnitude":1}}'),
             (6, sha("busy"), day(2), failure), (7, sha("busy"), day(1), "{")]
    texts = spark.createDataFrame([(t,) for t in ["done", "failed", "failed", "half", "busy", "", " ", None]], "text string")
    got = unanswered_texts(texts, spark.createDataFrame(saved, "response_id long, text_sha256 string, requested_at timestamp, body string"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        (t, sha(t), n, f, e) for t, n, f, e in [("failed", 2, 2, None), ("half", 1, 1, None), ("busy", 1, 2, "BUSY"),
                                                 ("", 1, 0, None), (" ", 1, 0, None)])


def test_newest_answer_counts_and_later_errors_do_not(spark):
    def answer(score):
        return json.dumps({"documentSentiment": {"magnitude": 1, "score": score}})

    sha = hashlib.sha256(b"hi").hexdigest()
    saved = [(3, sha, day(1), answer(0.1)), (1, sha, day(2), answer(0.2)), (2, sha, day(2), answer(0.3)),
             (4, sha, day(3), '{"error":{"code":429,"status":"BUSY"}}'), (5, sha, day(4), answer(0.9)[:-1])]
    texts = spark.createDataFrame([("hi",), ("Hi",), ("hi",), (None,)], "text string")
    got = hosted_sentiment(texts, spark.createDataFrame(saved, "response_id long, text_sha256 string, requested_at timestamp, body string"))
    assert [tuple(r) for r in got.collect()] == [("hi", 0.3, 1.0)] * 2


def test_requests_and_answers_cover_all_saved_texts(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    wanted = {r.text for r in model_reports.hosted_request_plan(spark, base).collect()}
    answered = {r.text for r in model_reports.hosted_model_sentiment(spark, base).select("text").distinct().collect()}
    streamed = {m[2] for r in spark.read.parquet(f"{base}/stream_deliveries.parquet").select("payload").collect()
                for m in brute.parse_payload(r.payload)[2] if m[2] is not None}
    assert not wanted & answered and streamed <= wanted | answered
