"""Health reports over queue deliveries: delays, redeliveries, replays, faults, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.timefmt import utc_date, utc_hour
from moodwire.operators.parse import parsed_messages, rejects, with_parsed


def exact_percentiles(values: DataFrame, group: str, value: str, percents: list[float],
                      bucket: float = 1000.0) -> DataFrame:
    """Exact nearest-rank percentiles per group: ``(group, p, value)``.

    The value at rank ``ceil(p * n)`` is found in two steps that never hold a
    group's raw rows in one task. First, counts per ``bucket`` units of value
    and a running sum over them locate the bucket holding each target rank.
    Then only rows of those few buckets are counted per exact value, and a
    running sum picks the value. One sum ranges over the buckets, the other over
    the distinct values of one bucket, never over rows: delays of seven hours in
    milliseconds give 25,200 buckets of up to a million microsecond values.
    """
    v = values.select(F.col(group).alias("g"), F.col(value).alias("v")).where(F.col("v").isNotNull())
    v = v.withColumn("b", F.floor(F.col("v") / F.lit(bucket)))
    n = v.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    targets = n.select("g", F.explode(F.array(*[
        F.struct(F.lit(p).alias("p"), F.ceil(F.lit(p) * F.col("n")).cast("long").alias("r")) for p in percents
    ])).alias("t")).select("g", "t.p", "t.r")
    coarse = v.groupBy("g", "b").agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    coarse = coarse.withColumn("end", F.sum("c").over(running))
    hit = targets.join(coarse, "g").where((F.col("end") - F.col("c") < F.col("r")) & (F.col("r") <= F.col("end"))) \
        .select("g", "p", "b", (F.col("r") - (F.col("end") - F.col("c"))).alias("r_in"))
    fine = v.join(hit.select("g", "b").distinct(), ["g", "b"]).groupBy("g", "b", "v").agg(
        F.count(F.lit(1)).alias("c"))
    running_fine = Window.partitionBy("g", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.withColumn("end", F.sum("c").over(running_fine))
    picked = hit.join(fine, ["g", "b"]).where(
        (F.col("end") - F.col("c") < F.col("r_in")) & (F.col("r_in") <= F.col("end")))
    return picked.select(F.col("g").alias(group), "p", F.col("v").alias(value))


def delivery_latency_report(deliveries: DataFrame) -> DataFrame:
    """Exact nearest-rank delivery-delay percentiles per UTC publish hour."""
    delay = ((F.unix_micros("arrival_time") - F.unix_micros("publish_time")) / F.lit(1000.0)).alias("delay")
    rows = deliveries.select(utc_hour(F.col("publish_time")).alias("hour"), delay, "delivery_attempt")
    stats = rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("delivery_attempt") > 1).cast("long").alias("redeliveries"),
        F.max("delay").alias("max_ms"),
    )
    pct = exact_percentiles(rows, "hour", "delay", [0.50, 0.95, 0.99]).groupBy("hour").agg(
        *[F.max(F.when(F.col("p") == p, F.col("delay"))).alias(name)
          for p, name in ((0.50, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms"))])
    return stats.join(pct, "hour", "left").select(
        "hour", "deliveries", "redeliveries", "p50_ms", "p95_ms", "p99_ms", "max_ms")


def redelivery_report(deliveries: DataFrame) -> DataFrame:
    """Payload texts delivered more than once: redelivered (one id) or republished (several)."""
    grouped = deliveries.groupBy("payload").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("message_id").alias("message_ids"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    ).where(F.col("deliveries") > 1)
    kind = F.when(F.col("message_ids") == 1, F.lit("redelivered")).otherwise(F.lit("republished"))
    return grouped.withColumn("kind", kind)


def replayed_message_report(deliveries: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Parsed messages whose own time lags their publish time by more than the threshold."""
    messages = parsed_messages(with_parsed(deliveries), "message_id", "publish_time")
    lag = (F.unix_micros("publish_time") / F.lit(1e6) - F.col("ts_seconds")).alias("lag_seconds")
    return messages.select("message_id", "position", "channel", "ts_seconds", "publish_time", lag) \
        .where(F.col("lag_seconds") > threshold_seconds)


def payload_fault_report(deliveries: DataFrame) -> DataFrame:
    """Rejected and cut payloads per UTC arrival day and reason, with their share of the day."""
    parsed = with_parsed(deliveries.select("message_id", "payload", "arrival_time"))
    bad = rejects(parsed, "stream", "message_id", "payload", "arrival_time") \
        .withColumn("day", utc_date(F.col("arrival_time")))
    counts = bad.groupBy("day", "lost", "reason").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("id").alias("distinct_messages"))
    totals = deliveries.groupBy(utc_date(F.col("arrival_time")).alias("day")).agg(F.count(F.lit(1)).alias("_all"))
    return counts.join(totals, "day").select(
        "day", "lost", "reason", "deliveries", "distinct_messages",
        (F.col("deliveries") / F.col("_all")).alias("share"))


def windowed_delivery_counts(deliveries: DataFrame, window_seconds: int = 5) -> DataFrame:
    """Deliveries, whole rejections and parsed messages per fixed arrival-time window."""
    parsed = with_parsed(deliveries.select("payload", "arrival_time")) \
        .withColumn("_w", F.window("arrival_time", f"{window_seconds} seconds"))
    return parsed.groupBy(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("_parsed.lost") == "payload").cast("long").alias("payloads_rejected"),
        F.sum(F.size("_parsed.messages")).cast("long").alias("messages"),
    )


def first_arrivals(deliveries: DataFrame) -> DataFrame:
    """The earliest-arriving delivery row of each message id (a partial aggregate)."""
    cols = [c for c in deliveries.columns if c != "message_id"]
    first = deliveries.groupBy("message_id").agg(F.min_by(F.struct(*cols), F.col("arrival_time")).alias("_d"))
    return first.select("message_id", *[F.col(f"_d.{c}").alias(c) for c in cols])
