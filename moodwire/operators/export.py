"""Export of saved chat-API responses into per-channel message archives.

Inputs are saved responses: channel lists ``(response_id, export_run_id,
team_id, fetched_at, body)`` and channel histories (the same plus
``channel_id``). Bodies are parsed with explicit schemas; a body that does not
parse or lacks its array is skipped here and reported by
:func:`export_error_report`.

A run's channels come from its successful list response; a history counts when
it parses with a ``messages`` array and its channel is listed in the same run.
The lookup of channel names is a join against the listed channels, which are
bounded by runs x (first page of) channels per workspace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.config import cut_lineage
from moodwire.functions.documents import whole_json
from moodwire.functions.markup import mentioned_users
from moodwire.functions.timefmt import utc_month_of_seconds
from moodwire.operators.frames import where_computed
from moodwire.schemas import CHANNEL_LIST_BODY, HISTORY_BODY
from moodwire.sinks.files import spread


def parsed_lists(lists: DataFrame) -> DataFrame:
    return lists.withColumn("_b", F.from_json(whole_json(F.col("body")), CHANNEL_LIST_BODY))


def successful_lists(lists: DataFrame) -> DataFrame:
    p = parsed_lists(lists)
    return where_computed(p, (F.col("_b.ok") == F.lit(True)) & F.col("_b.channels").isNotNull())


def channel_directory(lists: DataFrame) -> DataFrame:
    """One row per channel element of every successful list response (saved copies included)."""
    ok = successful_lists(lists)
    rows = ok.select("response_id", "export_run_id", "team_id", "fetched_at",
                     F.explode_outer("_b.channels").alias("c"),
                     F.coalesce(F.length("_b.response_metadata.next_cursor") > 0, F.lit(False)).alias("has_more"))
    return rows.where(F.col("c").isNotNull()).select(
        "response_id", "export_run_id", "team_id", "fetched_at",
        F.col("c.id").alias("channel_id"), F.col("c.name").alias("name"),
        F.col("c.is_archived").alias("is_archived"), "has_more")


def listed_channels(lists: DataFrame) -> DataFrame:
    """Distinct ``(team_id, export_run_id, channel_id, name)`` of successful lists."""
    return channel_directory(lists).select("team_id", "export_run_id", "channel_id", "name").distinct()


def run_order(lists: DataFrame) -> DataFrame:
    """Each run's place in its team's sequence: the fetch time of its successful list."""
    return successful_lists(lists).groupBy("team_id", "export_run_id").agg(F.min("fetched_at").alias("run_at"))


def parsed_histories(histories: DataFrame) -> DataFrame:
    """Histories whose body parses with a ``messages`` array."""
    p = histories.withColumn("_b", F.from_json(whole_json(F.col("body")), HISTORY_BODY)).drop("body")
    return where_computed(p, F.col("_b.messages").isNotNull())


def counted_histories(histories: DataFrame, lists: DataFrame) -> DataFrame:
    """Parsable histories of channels listed in the same run, with the listed name as ``channel``."""
    names = listed_channels(lists).withColumnRenamed("name", "channel")
    return parsed_histories(histories).join(names, ["team_id", "export_run_id", "channel_id"])


def history_messages(histories: DataFrame, lists: DataFrame) -> DataFrame:
    """One row per message element of every counted history (saved copies included)."""
    counted = counted_histories(histories, lists)
    rows = counted.select("response_id", "team_id", "channel_id", "channel",
                          F.posexplode_outer("_b.messages").alias("position", "m"))
    return rows.where(F.col("position").isNotNull()).select("response_id", "team_id", "channel_id", "channel", F.col("position").cast("int"),
                       F.col("m.ts").alias("ts"), F.col("m.text").alias("text"), F.col("m.user").alias("user"),
                       F.col("m.subtype").alias("subtype"), F.col("m.thread_ts").alias("thread_ts"))


def _archive_messages(messages: Column, channel: Column) -> Column:
    return F.transform(messages, lambda m: F.struct(
        m["ts"].alias("timestamp"), m["text"].alias("text"), channel.alias("channel")))


def chosen_histories(histories: DataFrame, lists: DataFrame) -> DataFrame:
    """The history that makes the final archive of each (team, channel name) after applying all runs in order.

    Per run and channel the latest counted history counts (fetched_at, then
    response_id); per team and name the one of the latest run wins, which is what
    applying the runs one after another leaves. Of channels that share a name in
    one run, the one with the largest id wins. Only ids and times are compared, so
    no message is shuffled.
    """
    keys = ["team_id", "export_run_id", "channel_id"]
    latest = counted_histories(histories, lists).groupBy(*keys).agg(
        F.max(F.struct("fetched_at", "response_id", "channel")).alias("h")).join(run_order(lists), keys[:2])
    return latest.groupBy("team_id", F.col("h.channel").alias("channel")).agg(
        F.max(F.struct("run_at", "export_run_id", "channel_id", "h")).alias("a")).select(
        "team_id", "channel", "a.export_run_id", "a.channel_id", "a.h.response_id", "a.h.fetched_at")


def channel_archives(histories: DataFrame, lists: DataFrame) -> DataFrame:
    """The final archive of every (team, channel name), see :func:`chosen_histories`.

    The choice is written first. Its size is then known, and while it is small the bodies
    are read where they lie and only the chosen ones are parsed and moved.
    """
    chosen = cut_lineage(chosen_histories(histories, lists)).withColumnsRenamed(
        {"response_id": "chosen_id", "fetched_at": "chosen_at"})
    found = histories.join(chosen, ["team_id", "export_run_id", "channel_id"]).where(
        F.col("response_id").eqNullSafe(F.col("chosen_id")) & F.col("fetched_at").eqNullSafe(F.col("chosen_at")))
    once = parsed_histories(found).dropDuplicates(["team_id", "channel"])  # a response may be saved twice
    messages = _archive_messages(F.col("_b.messages"), F.col("channel"))
    return once.select("team_id", "channel", "export_run_id", F.size(messages).cast("int").alias("message_count"),
                       messages.alias("messages"), "channel_id", F.col("fetched_at").alias("refreshed_at"))


def write_archives(archives: DataFrame, out_dir: str) -> None:
    """Write one JSON array file per (team, channel), replacing only those channels.

    Partition overwrite is dynamic: folders of channels that this write does not
    produce keep their earlier files.
    """
    body = F.to_json(F.col("messages"))
    archives.select("team_id", "channel", body.alias("value")) \
        .repartition("team_id", "channel") \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("team_id", "channel").text(out_dir)


def chunk_archives(archives: DataFrame, n: int = 25) -> DataFrame:
    """Cut each archive into consecutive chunks of at most ``n`` messages (no shuffle)."""
    count = F.size("messages")
    last = F.greatest(F.ceil(count / F.lit(float(n))) - 1, F.lit(0)).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), last),
                         lambda i: F.struct(i.alias("chunk"), F.slice("messages", i * n + 1, n).alias("messages")))
    return archives.select("team_id", "channel", F.inline(chunks)).select(
        "team_id", "channel", F.col("chunk").cast("int"), "messages")


def write_chunks(chunks: DataFrame, out_dir: str) -> None:
    """One file per chunk below ``team_id=/channel=``; replacing a channel drops all its old chunks.

    Each channel's chunks are written by one task in chunk order with one record
    per file, so file names (``...c000``, ``...c001``) follow chunk numbers.
    """
    spread(chunks.select("team_id", "channel", "chunk", F.to_json("messages").alias("value")), "team_id", "channel") \
        .sortWithinPartitions("team_id", "channel", "chunk") \
        .drop("chunk").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .option("maxRecordsPerFile", 1).partitionBy("team_id", "channel").text(out_dir)


def message_versions(histories: DataFrame, lists: DataFrame) -> DataFrame:
    """Every message of every counted history, with the version order key."""
    counted = counted_histories(histories, lists)
    return counted.select("team_id", "channel_id", "channel", "export_run_id", "response_id", "fetched_at",
                          F.explode_outer("_b.messages").alias("m")).where(F.col("m.ts").isNotNull())


def merge_versions(versions: DataFrame) -> DataFrame:
    """Latest version per (team_id, channel_id, ts); first and last sighting."""
    keyed = versions.select("team_id", "channel_id", F.col("m.ts").alias("ts"), "fetched_at", F.struct(
        "fetched_at", "response_id", "channel", F.col("m.text").alias("text"),
        F.col("m.edited").isNotNull().alias("edited"), F.col("m.subtype").alias("subtype"),
        F.col("m.user").alias("user"), F.col("m.thread_ts").alias("thread_ts"),
        F.col("m.reply_count").alias("reply_count")).alias("v"))
    merged = keyed.groupBy("team_id", "channel_id", "ts").agg(
        F.max_by("v", F.struct("v.fetched_at", "v.response_id")).alias("w"),
        F.min("fetched_at").alias("first_seen_at"), F.max("fetched_at").alias("last_seen_at"))
    return merged


def _latest_names(named: DataFrame) -> DataFrame:
    newest = F.max(F.struct("named_at", "named_by", "channel")).alias("n")
    return named.groupBy("team_id", "channel_id").agg(newest).select("team_id", "channel_id", "n.*")


def channel_names(histories: DataFrame, lists: DataFrame) -> DataFrame:
    """Each channel's name in the run of its latest counted history, and which response that was."""
    return _latest_names(counted_histories(histories, lists).select(
        "team_id", "channel_id", "channel", F.col("fetched_at").alias("named_at"),
        F.col("response_id").alias("named_by")))


def merged_history(histories: DataFrame, lists: DataFrame) -> DataFrame:
    """All counted history messages merged by (team_id, channel_id, ts), the latest version winning."""
    merged = merge_versions(message_versions(histories, lists))
    return merged.join(channel_names(histories, lists), ["team_id", "channel_id"]).select(
        "team_id", "channel_id", "ts", "channel", F.col("w.text").alias("text"),
        F.col("w.edited").alias("edited"), "first_seen_at", "last_seen_at",
        F.col("w.subtype").alias("subtype"), F.col("w.user").alias("user"),
        F.col("w.thread_ts").alias("thread_ts"), F.col("w.reply_count").alias("reply_count"),
        F.col("w.fetched_at").alias("version_at"), F.col("w.response_id").alias("version_id"),
        "named_at", "named_by")


def merge_into_archive(existing: DataFrame, incoming: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Upsert merged rows into an archive table's rows by key; idempotent.

    Both frames have the columns of :func:`merged_history`. The version with
    the later (version_at, version_id) wins; sightings widen; nothing is removed.
    All messages of a channel take its latest name. ``names`` (see
    :func:`channel_names`) adds those of channels whose latest history is empty.
    """
    name_cols = ["team_id", "channel_id", "channel", "named_at", "named_by"]
    cols = existing.columns
    both = existing.unionByName(incoming.select(*cols))
    value_cols = [c for c in cols if c not in {*name_cols, "ts", "first_seen_at", "last_seen_at"}]
    named = both.select(*name_cols)
    latest = _latest_names(named if names is None else named.unionByName(names.select(*name_cols)))
    merged = both.groupBy("team_id", "channel_id", "ts").agg(
        F.max_by(F.struct(*value_cols), F.struct("version_at", "version_id")).alias("w"),
        F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"))
    rows = merged.select("team_id", "channel_id", "ts", *[F.col(f"w.{c}").alias(c) for c in value_cols],
                         "first_seen_at", "last_seen_at")
    return rows.join(latest, ["team_id", "channel_id"]).select(*cols)


def covered_since(has_more: Column, messages: Column) -> Column:
    """The epoch seconds from which on a history shows all messages, minus infinity if no older ones exist.

    Null, so that it covers nothing, if there are older messages and none of its own has a time.
    """
    times = F.transform(messages, lambda m: m["ts"].try_cast("double"))
    return F.when(F.coalesce(has_more, F.lit(False)), F.array_min(F.filter(times, lambda t: t.isNotNull()))) \
        .otherwise(F.lit(float("-inf")))


def later_coverage(covers: DataFrame) -> DataFrame:
    """For each history, the earliest time that any later history of its channel covers, and the channel's newest name.

    ``covers`` has ``team_id, channel_id, at, since, channel``, with ``at`` ordering the
    histories. Only these few values are compared, so no message is shuffled.
    """
    once = covers.groupBy("team_id", "channel_id", "at").agg(F.min("since").alias("since"), F.max("channel").alias("channel"))
    newest_first = Window.partitionBy("team_id", "channel_id").orderBy(F.desc("at"))
    return once.select(
        "team_id", "channel_id", "at",
        F.min("since").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)).alias("later_since"),
        F.first("channel").over(newest_first.rowsBetween(Window.unboundedPreceding, 0)).alias("channel"))


def deleted_messages(histories: DataFrame, lists: DataFrame) -> DataFrame:
    """Messages that a later history should show but doesn't, because users deleted them.

    A history covers all times from its oldest message on, or every time if no
    older messages exist. A message is deleted if any history after the last one
    that holds it covers its time, so one that only moved off the first page
    stays. Only deleted messages are joined with the histories again, to find
    the first that misses them.
    """
    responses = counted_histories(histories, lists).select(
        "team_id", "channel_id", F.struct("fetched_at", "response_id").alias("at"), "channel",
        F.col("_b.has_more").alias("has_more"), F.col("_b.messages").alias("messages"))
    covers = responses.select("team_id", "channel_id", "at", "channel",
                              covered_since(F.col("has_more"), F.col("messages")).alias("since"))
    held = responses.select("team_id", "channel_id", "at", F.explode_outer("messages").alias("m")) \
        .where(F.col("m.ts").isNotNull()).groupBy("team_id", "channel_id", F.col("m.ts").alias("ts")) \
        .agg(F.max(F.struct("at", F.col("m.text").alias("text"))).alias("last"))
    time = F.col("ts").try_cast("double")
    gone = held.select("team_id", "channel_id", "ts", "last.text", F.col("last.at").alias("at")) \
        .join(later_coverage(covers), ["team_id", "channel_id", "at"]).where(F.col("later_since") <= time) \
        .select("team_id", "channel_id", "ts", "text", F.col("at").alias("seen"))
    missing = gone.join(covers, ["team_id", "channel_id"]).where((F.col("at") > F.col("seen")) & (F.col("since") <= time))
    return missing.groupBy("team_id", "channel_id", "ts").agg(
        F.first("text").alias("text"), F.first("seen.fetched_at").alias("last_seen_at"),
        F.min("at.fetched_at").alias("missing_at"))


def channel_name_history(lists: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Validity intervals of each channel's (name, is_archived) across export runs.

    ``existing`` intervals (same columns) are folded in as observations at their
    ``valid_from``, so upserting new runs recomputes and closes intervals exactly.
    """
    obs = channel_directory(lists).select("team_id", "channel_id", "name", "is_archived",
                                          F.col("fetched_at").alias("at")).distinct()
    if existing is not None:
        obs = obs.unionByName(existing.select("team_id", "channel_id", "name", "is_archived",
                                              F.col("valid_from").alias("at"))).distinct()
    w = Window.partitionBy("team_id", "channel_id").orderBy("at")
    prev_name, prev_arch = F.lag("name").over(w), F.lag("is_archived").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~prev_name.eqNullSafe(F.col("name")) | ~prev_arch.eqNullSafe(F.col("is_archived"))
    starts = obs.withColumn("_start", changed).where("_start")
    nxt = Window.partitionBy("team_id", "channel_id").orderBy("at")
    return starts.select("team_id", "channel_id", "name", "is_archived", F.col("at").alias("valid_from"),
                         F.lead("at").over(nxt).alias("valid_to"))


def _failure(body: Column, array_field: str) -> Column:
    v = F.try_parse_json(whole_json(body))
    ok = F.try_variant_get(v, "$.ok", "boolean")
    err = F.try_variant_get(v, "$.error", "string")
    arr_kind = F.schema_of_variant(F.try_variant_get(v, f"$.{array_field}", "variant"))
    has_array = F.coalesce(arr_kind.startswith("ARRAY"), F.lit(False))
    return (F.when(v.isNull(), F.lit("unparseable"))
            .when(ok == F.lit(False), F.coalesce(err, F.lit("unknown")))
            .when(~has_array, F.lit("missing_array")))


def export_error_report(lists: DataFrame, histories: DataFrame) -> DataFrame:
    """Failed responses per export run, team and error, for lists and histories."""
    l_fail = lists.select(F.lit("list").alias("kind"), "export_run_id", "team_id",
                          _failure(F.col("body"), "channels").alias("error"), F.lit(None).cast("string").alias("cid"))
    h_fail = histories.select(F.lit("history").alias("kind"), "export_run_id", "team_id",
                              _failure(F.col("body"), "messages").alias("error"), F.col("channel_id").alias("cid"))
    failed = l_fail.unionByName(h_fail).where(F.col("error").isNotNull())
    return failed.groupBy("kind", "export_run_id", "team_id", "error").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("cid").alias("channels"))


def archive_freshness(histories: DataFrame, lists: DataFrame) -> DataFrame:
    """Which run last refreshed each final archive, and why the latest run did not."""
    archives = channel_archives(histories, lists)
    latest = lists.groupBy("team_id").agg(
        F.max_by("export_run_id", F.struct("fetched_at", "response_id")).alias("latest_run"))
    listed = listed_channels(lists).select("team_id", F.col("export_run_id").alias("latest_run"),
                                           F.col("channel_id"), F.col("name").alias("latest_name"))
    a = archives.join(latest, "team_id", "left").join(listed, ["team_id", "latest_run", "channel_id"], "left")
    stale = F.col("export_run_id") != F.col("latest_run")
    reason = (F.when(~stale, F.lit(None).cast("string"))
              .when(F.col("latest_name").isNotNull() & (F.col("latest_name") != F.col("channel")), F.lit("renamed"))
              .when(F.col("latest_name").isNull(), F.lit("not_listed"))
              .otherwise(F.lit("fetch_failed")))
    return a.select("team_id", "channel", F.col("export_run_id").alias("refreshed_run"), "refreshed_at",
                    "latest_run", stale.alias("stale"), reason.alias("reason"))


def edited_message_report(histories: DataFrame, lists: DataFrame) -> DataFrame:
    """Consecutive versions of a message whose text differs."""
    v = message_versions(histories, lists).select(
        "team_id", "channel_id", F.col("m.ts").alias("ts"), F.col("m.text").alias("text"), "fetched_at",
        "response_id")
    w = Window.partitionBy("team_id", "channel_id", "ts").orderBy("fetched_at", "response_id")
    pairs = v.select("team_id", "channel_id", "ts", F.lag("text").over(w).alias("old_text"),
                     F.col("text").alias("new_text"), F.lag("fetched_at").over(w).alias("old_seen_at"),
                     F.col("fetched_at").alias("new_seen_at"), F.row_number().over(w).alias("_n"))
    return pairs.where((F.col("_n") > 1) & ~F.col("old_text").eqNullSafe(F.col("new_text"))).drop("_n")


def _ts_month(ts: Column) -> Column:
    return utc_month_of_seconds(ts.try_cast("double"))


def mention_counts(merged: DataFrame) -> DataFrame:
    """User mentions per (team, channel, UTC month of ts, mentioned user)."""
    users = mentioned_users(F.col("text"))
    per_row = F.transform(F.array_distinct(users), lambda u: F.struct(
        u.alias("u"), F.size(F.filter(users, lambda x: x == u)).alias("n")))
    rows = merged.select("team_id", "channel_id", _ts_month(F.col("ts")).alias("month"),
                         F.explode_outer(per_row).alias("x")).where(F.col("x").isNotNull())
    return rows.groupBy("team_id", "channel_id", "month", F.col("x.u").alias("mentioned")).agg(
        F.sum("x.n").cast("long").alias("mentions"), F.count(F.lit(1)).alias("messages"))


def channel_join_growth(merged: DataFrame) -> DataFrame:
    joins = merged.where(F.col("subtype") == "channel_join")
    return joins.groupBy("team_id", "channel_id", _ts_month(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("joins"), F.count_distinct("user").alias("joiners"))


def thread_starts(merged: DataFrame) -> DataFrame:
    return merged.where(F.col("thread_ts") == F.col("ts"))


ARCHIVE_TABLE_DDL = ("team_id STRING, channel_id STRING, ts STRING, channel STRING, text STRING, edited BOOLEAN, "
                     "subtype STRING, user STRING, thread_ts STRING, reply_count INT, version_at TIMESTAMP, "
                     "version_id BIGINT, named_at TIMESTAMP, named_by BIGINT, first_seen_at TIMESTAMP, "
                     "last_seen_at TIMESTAMP")


def upsert_history_archive(spark, incoming: DataFrame, table: str, location: str | None = None,
                           names: DataFrame | None = None) -> None:
    """Merge history messages into the archive table by (team_id, channel_id, ts).

    The archive table is this job's own and is created when missing. The merged
    rows are staged before the table is rewritten, so the old rows survive a
    failure; merging the same messages again changes nothing. Messages that
    :func:`purge_archive` removed only return if a history newer than that shows them.
    """
    from moodwire.sinks.tables import replace_table_rows

    if not spark.catalog.tableExists(table):
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE {table} ({ARCHIVE_TABLE_DDL}) USING parquet{where}")
    if spark.catalog.tableExists(purged_table(table)):
        purged = spark.table(purged_table(table)).withColumnRenamed("last_seen_at", "purged_at")
        incoming = incoming.join(purged, ["team_id", "channel_id", "ts"], "left") \
            .where(F.col("purged_at").isNull() | (F.col("version_at") > F.col("purged_at"))).drop("purged_at")
    existing = spark.table(table)
    merged = merge_into_archive(existing, incoming.select(*existing.columns), names)
    replace_table_rows(spark, merged, table)


PURGED_DDL = "team_id STRING, channel_id STRING, ts STRING, last_seen_at TIMESTAMP"


def purged_table(archive_table: str) -> str:
    """The table that remembers which messages were removed from an archive table. It holds no text."""
    return f"{archive_table}_purged"


def purge_archive(spark, deleted: DataFrame, table: str, location: str | None = None) -> None:
    """Remove the messages of :func:`deleted_messages` from the archive table for good.

    They are remembered first: a run that stops half-way can be repeated.
    """
    from moodwire.sinks.tables import replace_table_rows

    memory, key = purged_table(table), ["team_id", "channel_id", "ts"]
    if not spark.catalog.tableExists(memory):
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE {memory} ({PURGED_DDL}) USING parquet{where}")
    purged = spark.table(memory).unionByName(deleted.select(*key, "last_seen_at"))
    replace_table_rows(spark, purged.groupBy(*key).agg(F.max("last_seen_at").alias("last_seen_at")), memory)
    replace_table_rows(spark, spark.table(table).join(deleted, key, "left_anti"), table)


NAME_HISTORY_DDL = ("team_id STRING, channel_id STRING, name STRING, is_archived BOOLEAN, "
                    "valid_from TIMESTAMP, valid_to TIMESTAMP")


def upsert_name_history(spark, lists: DataFrame, table: str, location: str | None = None) -> None:
    """Fold newly saved channel lists into the name-history table, closing replaced intervals.

    The table is this job's own and is created when missing; new rows are
    staged before the table is rewritten.
    """
    from moodwire.sinks.tables import replace_table_rows

    if not spark.catalog.tableExists(table):
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE {table} ({NAME_HISTORY_DDL}) USING parquet{where}")
    existing = spark.table(table)
    replace_table_rows(spark, channel_name_history(lists, existing), table)
