"""Jobs that keep archives, scored rows and the stream in step, and those on saved answers."""

import collections
import datetime as dt
import json
import pathlib
import os
import statistics
import uuid

import brute
import export_brute as B
import pytest

from moodwire.functions.documents import whole_json
from moodwire.operators import export as X
from moodwire.operators.day_archives import write_day_archives
from moodwire.operators.parse import parse_archive_files
from moodwire.operators.score import LexiconScorer
from moodwire.plans import archive_jobs, loads, model_reports
from moodwire.sources.tables import read_archive_folder


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(spark, folder, table):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()]


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _history(rid, run, ts_list, at, has_more):
    messages = [{"ts": t, "text": f"text {t}"} for t in ts_list]
    return (rid, run, "T1", "C1", dt.datetime(2026, 1, at), json.dumps({"ok": True, "messages": messages, "has_more": has_more}))


def _responses(spark, histories, names):
    lists = [(100 + run, run, "T1", dt.datetime(2026, 1, run),
              json.dumps({"ok": True, "channels": [{"id": "C1", "name": name}]})) for run, name in names.items()]
    return (spark.createDataFrame(histories, "response_id long, export_run_id long, team_id string, channel_id string, "
                                             "fetched_at timestamp, body string"),
            spark.createDataFrame(lists, "response_id long, export_run_id long, team_id string, fetched_at timestamp, "
                                         "body string"))


def test_only_one_whole_json_value_counts(spark):
    # Bodies made up for the test, most of them damaged on purpose.
    bodies = {'{"a": 1}': True, ' [1, 2]\n': True, '{"a": 1} x': False, '{"a": 1}] x': False, '{"a": 1}} x': False,
              '{"a": 1}, "b": 2': False, '{"a": 1}, 2': False, "{'a': 1}": False, '{"a": 1': False, "": False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.w is not None for r in df.withColumn("w", whole_json(df.body)).collect()} == bodies


def test_deleted_messages_on_built_rows(spark):
    histories = [_history(1, 1, ["10", "20", "30"], 1, False), _history(2, 2, ["30", "40"], 2, True),
                 _history(3, 3, ["40"], 3, True), _history(4, 4, ["20", "40"], 4, True), _history(5, 5, [], 5, True)]
    got = X.deleted_messages(*_responses(spark, histories, {r: "a" for r in range(1, 6)})).collect()
    # 10 moved off the first page; 30 is missed by the fourth response, which goes back to 20.
    assert [(r.ts, r.text, r.last_seen_at.day, r.missing_at.day) for r in got] == [("30", "text 30", 2, 4)]


def test_merging_run_by_run_renames_old_messages(spark, work_dir):
    runs = [_history(1, 1, ["10"], 1, False), _history(2, 2, ["20"], 2, True), _history(3, 3, [], 3, True)]
    names, table = {1: "old", 2: "new", 3: "newest"}, f"archive_{uuid.uuid4().hex[:8]}"
    for run in runs:
        histories, lists = _responses(spark, [run], {run[1]: names[run[1]]})
        X.upsert_history_archive(spark, X.merged_history(histories, lists), table, f"{work_dir}/{table}",
                                 X.channel_names(histories, lists))
    at_once = X.merged_history(*_responses(spark, runs, names))
    assert _bag(spark.table(table).select(*at_once.columns)) == _bag(at_once)
    assert {r.channel for r in spark.table(table).collect()} == {"newest"}


def test_manifest_accounts_for_every_file(spark, folder):
    files = {r["file_id"]: r for r in _rows(spark, folder, "archive_files")}
    expected = {}
    for i, f in files.items():
        lost, kept, rows = brute.parse_payload(f["body"])
        written = sum(text is not None and brute.utc_text(ts) is not None for _, ts, text, _ in rows)
        size = None if lost == "payload" else len(json.JSONDecoder().raw_decode(f["body"].lstrip())[0])
        status = {"payload": "rejected", "tail": "cut"}.get(lost) or ("loaded" if size else "empty")
        expected[i] = (f["path"], status, size, kept, written)
    assert {r.file_id: tuple(r[1:]) for r in archive_jobs.archive_load_manifest(spark, folder).collect()} == expected


def test_incremental_load_equals_one_load(spark, work_dir):
    def body(*texts):
        return json.dumps([{"timestamp": "1700000000", "text": t, "channel": "c"} for t in texts])

    versions = [(1, "a", body("good", "bad"), 1), (2, "b", body("good"), 1), (3, "a", "not json", 2),
                (4, "b", "[]", 3), (5, "c", body("one"), 3), (6, "c", body("good", None), 4)]
    files = spark.createDataFrame([(i, p, b, dt.datetime(2026, 1, d)) for i, p, b, d in versions],
                                  "file_id long, path string, body string, modified_at timestamp")
    scorer = LexiconScorer(spark.createDataFrame([("good", 2, None), ("bad", -2, None)],
                                                 "term string, valence int, updated_at timestamp"))
    results = []
    for parts in ([files], [files.where("file_id < 3"), files.where("file_id < 5"), files, files]):
        name = f"rows_{uuid.uuid4().hex[:8]}"
        tables = {name: loads.ARCHIVE_ROWS_DDL, f"{name}_v": loads.ARCHIVE_VERSIONS_DDL, f"{name}_r": loads.QUARANTINE_DDL}
        for table, ddl in tables.items():
            loads.ensure_quarantine_table(spark, table, ddl, f"{work_dir}/{table}")
        counts = [loads.load_archive_changes(spark, part, scorer, *tables) for part in parts]
        assert sum(counts) == 6
        assert {(r.id, r.lost, r.reason) for r in spark.table(f"{name}_r").collect()} == {
            (3, "payload", "not_json"), (6, "message", "null_text")}
        results.append(_bag(spark.table(name)))
    assert counts == [2, 2, 2, 0] and results[0] == results[1]
    assert sorted((p, i, t) for p, i, _, _, t, _, _ in results[0]) == [("a", 0, "good"), ("a", 1, "bad"), ("c", 0, "good")]


def test_streamed_messages_return_from_their_archives(spark, folder, work_dir):
    first, expected = {}, collections.Counter()
    for r in _rows(spark, folder, "stream_deliveries"):
        if r["message_id"] not in first or r["arrival_time"] < first[r["message_id"]]["arrival_time"]:
            first[r["message_id"]] = r
    for r in first.values():
        for _, ts, text, channel in brute.parse_payload(r["payload"])[2]:
            if brute.utc_text(ts) is not None:
                expected[(round(ts, 6), text, channel)] += 1
    archives = archive_jobs.archive_streamed_messages(spark, folder, f"{work_dir}/days")
    files = read_archive_folder(spark, f"{work_dir}/days/day=*/file=*/part-*")
    assert files.count() == archives.count()
    got = collections.Counter((r.ts_seconds, r.text, r.channel) for r in parse_archive_files(files).collect())
    assert got == expected


def test_day_archives_replace_single_files(spark, work_dir):
    def write(texts):
        rows = [(dt.date(2026, 1, 1), c, [("1", t, c)]) for c, t in texts.items()]
        write_day_archives(spark.createDataFrame(
            rows, "day date, channel string, messages array<struct<timestamp:string,text:string,channel:string>>"), work_dir)
        found = pathlib.Path(work_dir).glob("day=*/file=*/*.txt")
        return {str(f): json.loads(f.read_text())[0]["text"] for f in found}

    first, second = write({"a": "one", "b": "two", None: "é"}), write({"b": "three"})
    assert sorted(first.values()) == ["one", "two", "é"] and sorted(second.values()) == ["one", "three", "é"]
    assert first.keys() == second.keys()


def test_rescoring_keeps_rows_and_settles(spark, data_root, work_dir):
    saved = spark.read.parquet(f"{data_root}/odd/sentiment_output.parquet")
    table, lexicon = f"results_{uuid.uuid4().hex[:8]}", spark.read.parquet(f"{data_root}/odd/lexicon.parquet")
    saved.write.option("path", f"{work_dir}/{table}").saveAsTable(table)
    terms = brute.normalize_lexicon([(r.term, r.valence, r.updated_at) for r in lexicon.collect()])
    expected = collections.Counter((r.timestamp, r.channel, r.text, *brute.score(r.text, terms)) for r in saved.collect())
    for _ in range(2):
        loads.rescore_result_table(spark, LexiconScorer(lexicon), table)
        assert _bag(spark.table(table).select("timestamp", "channel", "text", "score", "magnitude")) == expected


def test_distilled_model_follows_the_service(spark, data_root):
    rows = model_reports.distill_hosted_model(spark, f"{data_root}/sf0.01").collect()
    middle = statistics.median(r.score for r in rows)
    assert all(-1 <= r.predicted <= 1 for r in rows)
    assert sum(abs(r.score - r.predicted) for r in rows) <= 0.7 * sum(abs(r.score - middle) for r in rows)
