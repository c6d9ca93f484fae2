"""Table sinks and the batch and streaming loads on small inputs built here."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from moodwire.operators.merge import merge_scored, reconcile
from moodwire.plans import loads
from moodwire.operators.score import LexiconScorer
from moodwire.sinks.tables import MissingTableError, replace_table_rows
from moodwire.sources.tables import read_archive_folder, read_delivery_stream

RESULT_DDL = "timestamp STRING, channel STRING, text STRING, score DOUBLE, magnitude DOUBLE"


def _table(spark, work_dir, rows=()):
    name = f"results_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} ({RESULT_DDL}) USING parquet LOCATION '{work_dir}/{name}'")
    if rows:
        spark.createDataFrame(list(rows), RESULT_DDL).write.insertInto(name)
    return name


def _scorer(spark):
    return LexiconScorer(spark.createDataFrame([("good", 2, None), ("bad", -2, None)],
                                               "term string, valence int, updated_at timestamp"))


def _files(spark, bodies):
    return spark.createDataFrame([(i, f"f{i}.json", b) for i, b in enumerate(bodies)],
                                 "file_id long, path string, body string")


# Messages and payloads in this module are made up for the test.
def _msg(ts, text, channel="c"):
    return {"timestamp": ts, "text": text, "channel": channel}


def test_batch_load_replaces_rows(spark, work_dir):
    table = _table(spark, work_dir, [("2000-01-01 00:00:00", "old", "x", 0.0, 0.0)])
    files = _files(spark, [json.dumps([_msg("1700000000.5", "good"), _msg("1700000001", None)]),
                           "<html>", json.dumps([_msg("1e30", "bad")])])
    written = loads.run_batch_load(spark, files, _scorer(spark), table, quarantine_table=f"{table}_q")
    rows = spark.table(table).collect()
    assert written == 1 and len(rows) == 1
    assert rows[0].asDict() == {"timestamp": "2023-11-14 22:13:20", "channel": "c", "text": "good",
                                "score": 0.459, "magnitude": 0.459}
    reasons = sorted((r.lost, r.reason) for r in spark.table(f"{table}_q").collect())
    assert reasons == [("message", "bad_time"), ("message", "null_text"), ("payload", "not_json")]
    loads.run_batch_load(spark, files, _scorer(spark), table)
    assert spark.table(table).count() == 1


def test_missing_target_fails(spark):
    with pytest.raises(MissingTableError):
        loads.run_batch_load(spark, _files(spark, ["[]"]), _scorer(spark), "no_such_table")


def test_failed_write_keeps_old_rows(spark, work_dir):
    table = _table(spark, work_dir, [("2000-01-01 00:00:00", "old", "x", 0.0, 0.0)])
    failing = spark.createDataFrame([("a",)], "text string").select(
        F.lit("t").alias("timestamp"), F.lit("c").alias("channel"), "text",
        F.raise_error(F.lit("scoring failed")).cast("double").alias("score"), F.lit(0.0).alias("magnitude"))
    with pytest.raises(Exception):
        replace_table_rows(spark, failing, table)
    assert [r.text for r in spark.table(table).collect()] == ["x"]


@pytest.mark.parametrize("failing", ["ensure_quarantine_table", "replace_table_rows"])
def test_batch_load_keeps_old_rows_when_a_write_fails(spark, work_dir, monkeypatch, failing):
    table = _table(spark, work_dir, [("2000-01-01 00:00:00", "old", "x", 0.0, 0.0)])

    def fail(*args):
        raise OSError("disk full")

    monkeypatch.setattr(loads, failing, fail)
    with pytest.raises(OSError):
        loads.run_batch_load(spark, _files(spark, [json.dumps([_msg("1", "good")]), "<html>"]), _scorer(spark), table, f"{table}_q")
    assert [r.text for r in spark.table(table).collect()] == ["x"]


def test_archive_of_empty_files_leaves_an_empty_table(spark, work_dir):
    table = _table(spark, work_dir, [("2000-01-01 00:00:00", "old", "x", 0.0, 0.0)])
    assert loads.run_batch_load(spark, _files(spark, ["[]", "[]"]), _scorer(spark), table, f"{table}_q") == 0
    assert spark.table(table).count() == 0


@pytest.mark.parametrize("stop", ["touch", "move"])
def test_batch_stopped_half_way_is_appended_once(spark, work_dir, monkeypatch, stop):
    from moodwire.sinks import tables

    first, second = _table(spark, work_dir), _table(spark, work_dir)
    rows = spark.createDataFrame([("t", "c", str(i), 0.0, 0.0) for i in range(40)], RESULT_DDL).repartition(4)
    sink = tables.StreamAppend(spark, lambda frame: {first: frame, second: frame}, f"{work_dir}/commits")
    work, calls = getattr(tables, stop), []

    def stopped(*args):
        calls.append(args)
        if len(calls) == (1 if stop == "touch" else 2):
            raise KeyboardInterrupt
        work(*args)

    monkeypatch.setattr(tables, stop, stopped)
    with pytest.raises(KeyboardInterrupt):
        sink(rows, 7)
    for _ in range(2):
        sink(rows, 7)
        for table in (first, second):
            assert sorted(int(r.text) for r in spark.table(table).collect()) == list(range(40))
    assert len(calls) == (2 if stop == "touch" else 3)  # one for each table or batch, not for each file


def test_appended_rows_lie_beside_inserted_ones_and_are_replaced(spark, work_dir):
    from moodwire.sinks.tables import append_once

    table = _table(spark, work_dir, [("t", "c", "inserted", 0.0, 0.0)])
    append_once(spark, spark.createDataFrame([("t", "c", "appended", 0.0, 0.0)], RESULT_DDL), table, "one")
    spark.sql(f"INSERT INTO {table} VALUES ('t', 'c', 'later', 0.0, 0.0)")
    assert {r.text for r in spark.table(table).collect()} == {"inserted", "appended", "later"}
    assert replace_table_rows(spark, spark.table(table).where("text != 'later'"), table) == 2
    append_once(spark, spark.createDataFrame([("t", "c", "new", 0.0, 0.0)], RESULT_DDL), table, "two")
    assert {r.text for r in spark.table(table).collect()} == {"inserted", "appended", "new"}


def test_earlier_versions_stay_as_stated(spark, work_dir):
    from moodwire.sinks.tables import earlier_versions, table_location

    table = _table(spark, work_dir, [("t", "c", "0", 0.0, 0.0)])
    first, seen = table_location(spark, table), []
    for i in range(1, 6):
        rows = spark.createDataFrame([("t", "c", str(i), 0.0, 0.0)], RESULT_DDL)
        replace_table_rows(spark, rows, table, keep=2)
        seen.append(table_location(spark, table))
        assert [r.text for r in spark.table(table).collect()] == [str(i)]
        # The folder that this process didn't write is never removed.
        assert sorted(earlier_versions(spark, table)) == sorted([first, *seen[:-1][-2:]])


def test_stream_accounts_for_every_message(spark, work_dir):
    table = _table(spark, work_dir)
    folder = os.path.join(work_dir, "deliveries")
    _write_deliveries(spark, folder, [[json.dumps([_msg("1", "good"), _msg("2", None), _msg("1e30", "bad")]), "<html>"]])
    loads.start_streaming_load(spark, read_delivery_stream(spark, folder), _scorer(spark), table, os.path.join(work_dir, "ck"),
                               quarantine_table=f"{table}_q").awaitTermination()
    assert spark.table(table).count() == 1
    assert sorted(r.reason for r in spark.table(f"{table}_q").collect()) == ["bad_time", "not_json", "null_text"]


def test_columns_written_in_target_order(spark, work_dir):
    name = f"swapped_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (text STRING, timestamp STRING, channel STRING, magnitude DOUBLE,"
              f" score DOUBLE) USING parquet LOCATION '{work_dir}/{name}'")
    loads.run_batch_load(spark, _files(spark, [json.dumps([_msg("0", "bad", "c")])]), _scorer(spark), name)
    row = spark.table(name).first()
    assert row.text == "bad" and row.channel == "c" and row.score == -0.459


def _write_deliveries(spark, folder, batches):
    for n, payloads in enumerate(batches):
        rows = [(n * 100 + i, None, p, None, None, None) for i, p in enumerate(payloads)]
        df = spark.createDataFrame(rows, "message_id long, ordering_key string, payload string, "
                                         "publish_time timestamp, arrival_time timestamp, delivery_attempt int")
        df = df.withColumn("publish_time", F.timestamp_seconds(F.lit(1700000000 + n))) \
            .withColumn("arrival_time", F.timestamp_seconds(F.lit(1700000001 + n)))
        df.coalesce(1).write.mode("append").parquet(folder)


def test_streaming_load_appends_and_restarts_cleanly(spark, work_dir):
    table = _table(spark, work_dir, [("2000-01-01 00:00:00", "old", "x", 0.0, 0.0)])
    folder = os.path.join(work_dir, "deliveries")
    good = json.dumps([_msg("1700000000.5", "good")])
    _write_deliveries(spark, folder, [[good, good, "null"], [json.dumps([_msg("1", "bad"), None])]])
    checkpoint = os.path.join(work_dir, "ck")

    def run():
        stream = read_delivery_stream(spark, folder, max_files_per_trigger=1)
        loads.start_streaming_load(spark, stream, _scorer(spark), table, checkpoint,
                                   quarantine_table=f"{table}_q").awaitTermination()

    run()
    assert spark.table(table).count() == 4
    run()
    assert spark.table(table).count() == 4
    assert sorted(r.reason for r in spark.table(f"{table}_q").collect()) == ["not_array", "null_element"]


def test_batch_and_stream_give_the_same_rows(spark, work_dir):
    payloads = [json.dumps([_msg("1700000000.5", "good"), _msg("1700000100.25", "bad bad", None)]), "[]"]
    t1, t2 = _table(spark, work_dir), _table(spark, work_dir)
    loads.run_batch_load(spark, _files(spark, payloads), _scorer(spark), t1)
    folder = os.path.join(work_dir, "deliveries")
    _write_deliveries(spark, folder, [payloads])
    loads.start_streaming_load(spark, read_delivery_stream(spark, folder), _scorer(spark), t2,
                               os.path.join(work_dir, "ck2"), window_seconds=3600).awaitTermination()
    assert sorted(map(tuple, spark.table(t1).collect()), key=repr) == \
        sorted(map(tuple, spark.table(t2).collect()), key=repr)


def test_merge_is_idempotent_and_null_safe(spark):
    existing = spark.createDataFrame([("t", None, "a", 0.0, 0.0), ("t", None, "a", 0.0, 0.0),
                                      ("t", "c", "b", 0.1, 0.1)], RESULT_DDL)
    incoming = spark.createDataFrame([("t", None, "a", 0.5, 0.5), ("t", None, "a", 0.5, 0.5)], RESULT_DDL)
    once = merge_scored(existing, incoming)
    twice = merge_scored(once, incoming)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert sorted(map(tuple, once.collect()), key=repr) == [("t", "c", "b", 0.1, 0.1), ("t", None, "a", 0.5, 0.5)]
    diff = {(r.text, r.status): (r.expected, r.actual) for r in reconcile(incoming, existing).collect()}
    assert diff == {("b", "extra"): (0, 1)}


def test_archive_folder_reader(spark, work_dir):
    folder = os.path.join(work_dir, "archive")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write(json.dumps([_msg("1", "x")], indent=2))
    rows = read_archive_folder(spark, f"{folder}/*.json").collect()
    assert len(rows) == 1 and json.loads(rows[0].body)[0]["text"] == "x"


def test_every_matching_file_is_loaded(spark, work_dir):
    folder, table = os.path.join(work_dir, "archive"), _table(spark, work_dir)
    os.makedirs(folder)
    for name, body in (("_a.json", json.dumps([_msg("1", "good")])), ("b.json", json.dumps([_msg("1", "bad")])),
                       ("c.json", ""), ("_SUCCESS", ""), (".hidden.json", "[]")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)
    files = read_archive_folder(spark, f"{folder}/*")
    assert loads.run_batch_load(spark, files, _scorer(spark), table, f"{table}_q") == 2
    assert {r.text for r in spark.table(table).collect()} == {"good", "bad"}
    empty, = spark.table(f"{table}_q").collect()
    assert empty.id == files.where("body = ''").first().file_id


def test_source_overlap_counts_both_sides(spark):
    from moodwire.operators.merge import source_overlap

    batch = spark.createDataFrame([("t", None, "a", 0.0, 0.0), ("t", None, "a", 0.0, 0.0), ("t", "c", "b", 0.0, 0.0),
                                   ("u", "c", "x", 0.0, 0.0)], RESULT_DDL)
    stream = spark.createDataFrame([("t", None, "a", 0.0, 0.0), ("t", "c", "b", 0.0, 0.0), ("t", "c", "b", 0.0, 0.0),
                                    ("t", "d", "b", 0.0, 0.0)], RESULT_DDL)
    got = {(r.timestamp, r.channel, r.text): (r.batch_rows, r.stream_rows)
           for r in source_overlap(batch, stream).collect()}
    assert got == {("t", None, "a"): (2, 1), ("t", "c", "b"): (1, 2)}


def test_deduplicated_load_across_batches_and_restart(spark, work_dir):
    from moodwire.streaming.jobs import deduplicated_load

    table = _table(spark, work_dir)
    folder = os.path.join(work_dir, "deliveries")

    def write(rows):
        df = spark.createDataFrame(rows, "message_id long, ordering_key string, payload string, "
                                         "publish_time timestamp, arrival_time timestamp, delivery_attempt int")
        df.coalesce(1).write.mode("append").parquet(folder)

    t0 = dt.datetime(2026, 11, 1)
    one = json.dumps([_msg("1793491200.5", "good")])
    two = json.dumps([_msg("1793491300.5", "bad")])
    write([(1, None, one, t0, t0 + dt.timedelta(seconds=1), 1), (2, None, two, t0, t0 + dt.timedelta(seconds=2), 1)])
    # A redelivery of message 1 and a publisher retry of message 2 under a new id, in a later file.
    write([(1, None, one, t0, t0 + dt.timedelta(minutes=5), 2), (3, None, two, t0, t0 + dt.timedelta(minutes=6), None)])
    checkpoint = os.path.join(work_dir, "dedup")

    def run():
        stream = read_delivery_stream(spark, folder, max_files_per_trigger=1)
        deduplicated_load(spark, stream, _scorer(spark), table, checkpoint).awaitTermination()

    run()
    texts = sorted(r.text for r in spark.table(table).collect())
    assert texts == ["bad", "bad", "good"]
    run()
    assert spark.table(table).count() == 3


def _deliver(spark, folder, rows):
    """One file of deliveries (message id, seconds of arrival, text)."""
    t0 = dt.datetime(2026, 11, 1)
    spark.createDataFrame(
        [(i, None, json.dumps([_msg("1", text)]), t0, t0 + dt.timedelta(seconds=s), 1) for i, s, text in rows],
        "message_id long, ordering_key string, payload string, publish_time timestamp, arrival_time timestamp, "
        "delivery_attempt int").coalesce(1).write.mode("append").parquet(folder)


def test_alerts_are_sent_as_windows_close(spark, work_dir):
    from moodwire.streaming.jobs import count_negative_windows

    names = [f"{kind}_{uuid.uuid4().hex[:8]}" for kind in ("counts", "alerts")]
    for name in names:
        spark.sql(f"CREATE TABLE {name} (window_start TIMESTAMP, channel STRING, messages BIGINT, negative BIGINT, "
                  f"min_score DOUBLE) USING parquet LOCATION '{work_dir}/{name}'")
    folder, sent = f"{work_dir}/deliveries", []
    for rows in ([(1, 10, "bad"), (2, 20, "bad")],
                 [(3, 30, "bad"), (1, 40, "bad"), (4, 310, "bad"), (5, 320, "bad")],  # closes the first window
                 [(6, 330, "bad"), (7, 50, "bad")],  # the second is still open; a late one for the first
                 [(8, 5000, "good")]):  # closes the second after a pause
        _deliver(spark, folder, rows)
        count_negative_windows(spark, read_delivery_stream(spark, folder), _scorer(spark), names[0], f"{work_dir}/ck",
                               alerts_table=names[1]).awaitTermination()
        sent.append(sorted((r.window_start.minute, r.messages, r.negative) for r in spark.table(names[1]).collect()))
    assert sent == [[], [(0, 3, 3)], [(0, 3, 3)], [(0, 3, 3), (5, 3, 3)]]


def test_watermark_counts_drop_late_deliveries(spark, work_dir):
    from moodwire.streaming.jobs import read_state, watermark_window_counts

    folder = f"{work_dir}/deliveries"
    for rows in ([(1, 10, "a"), (2, 70, "a")],
                 [(3, 5000, "a"), (4, 20, "a")],  # one that is late, but within the tolerance
                 [(5, 30, "a"), (6, 4990, "a")],  # one that is too late
                 [(7, 9000, "a")]):
        _deliver(spark, folder, rows)
        watermark_window_counts(read_delivery_stream(spark, folder), f"{work_dir}/out").awaitTermination()
    t0 = dt.datetime(2026, 11, 1)
    got = {(r.window_start - t0).total_seconds(): (r.deliveries, r.messages)
           for r in read_state(spark, f"{work_dir}/out", ["window_start"]).collect()}
    assert got == {0: (2, 2), 60: (1, 1), 4980: (2, 2)}


def test_record_of_seen_ids_keeps_to_the_horizon(spark, work_dir):
    from moodwire.streaming.jobs import FirstDeliveryAppend

    table, t0 = _table(spark, work_dir), dt.datetime(2026, 11, 1)
    scorer = _scorer(spark)
    sink = FirstDeliveryAppend(spark, lambda p: loads.outputs_from_parsed(p, scorer, table, None), f"{work_dir}/ck", 86_400)
    body = json.dumps([_msg("1793491200.5", "good")])
    for day in range(5):  # each day has a new message and a redelivery of the day before
        rows = [(i, None, body, t0 + dt.timedelta(days=i), t0 + dt.timedelta(days=day), 1) for i in (day, max(0, day - 1))]
        sink(spark.createDataFrame(rows, "message_id long, ordering_key string, payload string, publish_time timestamp, "
                                         "arrival_time timestamp, delivery_attempt int"), day)
    assert spark.table(table).count() == 5
    # The folder of batch 3 took in those before it, but for what was published over a day before.
    assert sorted(os.listdir(f"{work_dir}/ck/seen-ids")) == ["3", "4"]
    assert [{r.message_id for r in spark.read.parquet(f"{work_dir}/ck/seen-ids/{n}").collect()} for n in (3, 4)] == [{2, 3}, {4}]


def test_seen_ids_are_found_whatever_folder_they_lie_in(spark, work_dir, monkeypatch):
    from moodwire.streaming import jobs

    t0, total = dt.datetime(2026, 11, 1), 11
    for limit in (jobs.BROADCAST_IDS, 0):
        monkeypatch.setattr(jobs, "BROADCAST_IDS", limit)
        folder = f"{work_dir}/seen-{limit}"
        seen = jobs.SeenIds(spark, folder, 86_400)
        for n in range(total):
            if n == 6:
                seen = jobs.SeenIds(spark, folder, 86_400)  # after a restart
            for _ in range(2 if n in (3, 7) else 1):  # these two are repeated
                arrived = spark.createDataFrame([(i, t0) for i in range(n + 1)], "message_id long, publish_time timestamp")
                new = seen.new_ones(arrived, n).persist()
                assert [r.message_id for r in new.collect()] == [n]
                seen.add(new, n)
        assert len(seen._folders(0, total)) == 3  # of 8, 2 and 1 batches


def test_streaming_load_with_fitted_classifier(spark, work_dir):
    from moodwire.operators import classifier as C

    # Ratings invented for the test: short texts with clear human labels.
    ratings = spark.createDataFrame(
        [(i, text, label) for i, (text, label) in enumerate(
            [("good good", 1), ("good", 1), ("bad", -1), ("bad bad", -1), ("meeting at noon", 0),
             ("lunch", 0), ("good stuff", 1), ("bad news", -1), ("the plan", 0)] * 4)],
        "rating_id long, text string, label int")
    model = C.fit_classifier(ratings, _scorer(spark))
    C.save(model, os.path.join(work_dir, "model"))
    scorer = C.ClassifierScorer(C.load(os.path.join(work_dir, "model")), _scorer(spark))
    table = _table(spark, work_dir)
    folder = os.path.join(work_dir, "deliveries")
    _write_deliveries(spark, folder, [[json.dumps([_msg("1700000000.5", "good good"), _msg("1700000001", "bad")])]])
    loads.start_streaming_load(spark, read_delivery_stream(spark, folder), scorer, table,
                               os.path.join(work_dir, "ck")).awaitTermination()
    rows = {r.text: r for r in spark.table(table).collect()}
    assert rows["good good"].score > 0 > rows["bad"].score
    assert all(-1 <= r.score <= 1 and 0 <= r.magnitude <= 1 for r in rows.values())


def test_payload_file_stream_and_kafka_shape(spark, work_dir):
    from moodwire.operators.parse import parse_deliveries
    from moodwire.sources.tables import deliveries_from_kafka, read_payload_file_stream

    folder = os.path.join(work_dir, "drop")
    os.makedirs(folder)
    for i, body in enumerate([json.dumps([_msg("1700000000.5", "good")], indent=2), "<html>"]):
        with open(os.path.join(folder, f"p{i}.json"), "w") as fh:
            fh.write(body)
    stream = read_payload_file_stream(spark, folder)
    out = os.path.join(work_dir, "out")
    parse_deliveries(stream).writeStream.format("parquet").option("path", out) \
        .option("checkpointLocation", os.path.join(work_dir, "ck3")).trigger(availableNow=True).start() \
        .awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert [(r.position, r.text) for r in rows] == [(0, "good")] and rows[0].arrival_time is not None
    kafka = spark.createDataFrame([(b"C1", json.dumps([_msg("1", "bad")]).encode(), 3, 7, dt.datetime(2026, 1, 1))],
                                  "key binary, value binary, partition int, offset long, timestamp timestamp")
    got = parse_deliveries(deliveries_from_kafka(kafka)).collect()
    assert [(r.message_id, r.text) for r in got] == [(3 * (1 << 40) + 7, "bad")]
