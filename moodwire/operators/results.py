"""Reports over the sentiment result table ``(timestamp, channel, text, score, magnitude)``.

Every report is a DataFrame -> DataFrame function. Grouping reports rely on
partial (map-side) aggregation, so a channel holding a third of all rows costs
no more than any other key. Window functions only ever run over small,
already aggregated tables (per channel and day, week or month), and top-k
reports filter on ``row_number`` so that Spark's window-group limit trims each
map partition to k rows per key before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.markup import emoji_names, link_hosts
from moodwire.functions.sentiment import tokens, valence
from moodwire.functions.timefmt import result_day, week_monday

WHITE_SPACE = " \t\n\r\f\u000b"


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def with_day(results: DataFrame) -> DataFrame:
    return results.withColumn("day", result_day(F.col("timestamp")))


def channel_daily_sentiment(results: DataFrame) -> DataFrame:
    return with_day(results).groupBy("channel", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("score").alias("avg_score"),
        F.avg("magnitude").alias("avg_magnitude"),
        _count_if(F.col("score") < 0).alias("negative"),
        _count_if(F.col("score") > 0).alias("positive"),
    )


def channel_sentiment_summary(results: DataFrame) -> DataFrame:
    return results.groupBy("channel").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("score").alias("avg_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.sum("magnitude").alias("total_magnitude"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        _count_if(F.col("text").rlike(r"^\s*$")).alias("empty_texts"),
    )


def hourly_activity_profile(results: DataFrame) -> DataFrame:
    day = result_day(F.col("timestamp"))
    weekday = (F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")
    hour = F.substring(F.col("timestamp"), 12, 2).try_cast("int")
    return results.groupBy(weekday.alias("weekday"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.avg("score").alias("avg_score"))


def rolling_7day_channel_sentiment(results: DataFrame) -> DataFrame:
    daily = with_day(results).groupBy("channel", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"))
    w = Window.partitionBy("channel").orderBy(F.unix_date(F.col("day"))).rangeBetween(-6, 0)
    return daily.select(
        "channel", "day",
        F.sum("n").over(w).alias("messages_7d"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("avg_score_7d"),
    )


def top_negative_messages(results: DataFrame, k: int = 10) -> DataFrame:
    negative = results.where(F.col("score") < 0).distinct()
    w = Window.partitionBy("channel").orderBy(
        F.col("score").asc(), F.col("magnitude").desc(), F.col("timestamp").desc(), F.col("text").asc())
    ranked = negative.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("channel", F.col("rank").cast("int"), "timestamp", "text", "score", "magnitude")


def mixed_sentiment_messages(results: DataFrame, score_bound: float = 0.25,
                             magnitude_bound: float = 1.0) -> DataFrame:
    return results.where((F.abs("score") <= score_bound) & (F.col("magnitude") >= magnitude_bound)) \
        .select("timestamp", "channel", "text", "score", "magnitude")


def weekly_negative_share(results: DataFrame) -> DataFrame:
    week = week_monday(result_day(F.col("timestamp")))
    return results.groupBy("channel", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("messages"), _count_if(F.col("score") < 0).alias("negative")) \
        .withColumn("negative_share", F.col("negative") / F.col("messages"))


def sentiment_shift_alerts(results: DataFrame, min_rows: int = 5, drop: float = 0.2) -> DataFrame:
    week = week_monday(result_day(F.col("timestamp")))
    weekly = results.where(F.col("channel").isNotNull()).groupBy("channel", week.alias("week_start")) \
        .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("avg_score")) \
        .where(F.col("n") >= min_rows)
    prev = weekly.select("channel", F.date_add("week_start", 7).alias("week_start"),
                         F.col("avg_score").alias("prev_avg_score"))
    joined = weekly.join(prev, ["channel", "week_start"])
    return joined.where(F.col("avg_score") - F.col("prev_avg_score") <= -drop).select(
        "channel", "week_start", "avg_score", "prev_avg_score",
        (F.col("prev_avg_score") - F.col("avg_score")).alias("drop"))


def channel_activity_rank(results: DataFrame) -> DataFrame:
    month = F.substring(F.col("timestamp"), 1, 7)
    per = results.groupBy(month.alias("month"), "channel").agg(F.count(F.lit(1)).alias("messages"))
    totals = per.groupBy("month").agg(F.sum("messages").alias("_total"))
    w = Window.partitionBy("month").orderBy(F.col("messages").desc())
    return per.where(F.col("channel").isNotNull()).join(totals, "month").select(
        "month", "channel", "messages",
        F.dense_rank().over(w).cast("int").alias("rank"),
        (F.col("messages") / F.col("_total")).alias("share"))


def daily_volume_change(results: DataFrame) -> DataFrame:
    # One row per calendar day: the window below runs over a table bounded by
    # the number of days, not by the number of messages.
    daily = with_day(results).groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("score").alias("avg_score"))
    w = Window.orderBy("day")
    prev_day = F.lag("day").over(w)
    return daily.select(
        "day", "messages", "avg_score", prev_day.alias("prev_day"),
        (F.col("messages") - F.lag("messages").over(w)).alias("volume_change"),
        (F.col("avg_score") - F.lag("avg_score").over(w)).alias("score_change"))


def approx_distinct_texts_daily(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    return with_day(results).groupBy("channel", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("text", rsd).alias("distinct_texts"))


def approx_score_quantiles(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy)
    return results.groupBy("channel").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q")).select(
        "channel", "messages", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"))


def sampled_channel_sentiment(results: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Mean score per channel from a reproducible hash sample with a 95% normal interval.

    A row is kept when a seeded 64-bit hash of all its columns falls in the
    lowest ``fraction`` of the hash range, so equal rows share the decision
    and reruns pick the same sample.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), "timestamp", "channel", "text", "score", "magnitude"), F.lit(buckets))
    sample = results.where(F.col("channel").isNotNull() & (h < F.lit(int(fraction * buckets))))
    agg = sample.groupBy("channel").agg(
        F.count(F.lit(1)).alias("sampled"), F.avg("score").alias("est_avg_score"),
        F.stddev_samp("score").alias("_s"))
    half = F.when(F.col("sampled") > 1, F.lit(1.96) * F.col("_s") / F.sqrt("sampled")).otherwise(F.lit(0.0))
    return agg.select("channel", "sampled", "est_avg_score",
                      (F.col("est_avg_score") - half).alias("ci_low"),
                      (F.col("est_avg_score") + half).alias("ci_high"))


def cross_channel_duplicate_texts(results: DataFrame) -> DataFrame:
    trimmed = F.trim(F.col("text"), F.lit(WHITE_SPACE))
    grouped = results.where(trimmed != "").groupBy(trimmed.alias("text")).agg(
        F.count_distinct("channel").alias("channels"),
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
    return grouped.where(F.col("channels") >= 2)


def _per_row_counts(items: Column) -> Column:
    """[(item, occurrences in this row)] for each distinct item of an array column."""
    return F.transform(F.array_distinct(items),
                       lambda x: F.struct(x.alias("item"), F.size(F.filter(items, lambda y: y == x)).alias("n")))


def _usage(results: DataFrame, items: Column, name: str, uses: str) -> DataFrame:
    exploded = results.select("channel", F.explode_outer(_per_row_counts(items)).alias("_u")) \
        .where(F.col("_u").isNotNull())
    return exploded.groupBy("channel", F.col("_u.item").alias(name)).agg(
        F.sum("_u.n").cast("long").alias(uses), F.count(F.lit(1)).alias("messages"))


def emoji_usage(results: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Emoji code uses per channel with their valence from the normalized lexicon."""
    usage = _usage(results, emoji_names(F.col("text")), "name", "uses")
    lex = lexicon.select(F.col("term").alias("name"), F.col("valence").cast("int").alias("valence"))
    return usage.join(lex, "name", "left").select("channel", "name", "uses", "messages", "valence")


def link_domains(results: DataFrame) -> DataFrame:
    return _usage(results, link_hosts(F.col("text")), "host", "links") \
        .select("channel", "host", "links", "messages")


def message_length_histogram(results: DataFrame) -> DataFrame:
    length = F.length("text").cast("long")
    guess = F.pow(F.lit(2.0), F.floor(F.log2(length))).cast("long")
    fixed = F.when(guess * 2 <= length, guess * 2).when(guess > length, guess / 2).otherwise(guess).cast("long")
    bucket = F.when(length == 0, F.lit(0).cast("long")).otherwise(fixed)
    return results.groupBy("channel", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("messages"), F.avg("score").alias("avg_score"))


def top_terms_per_channel(results: DataFrame, k: int = 20) -> DataFrame:
    words = results.where(F.col("channel").isNotNull()) \
        .select("channel", F.explode_outer(tokens(F.col("text"))).alias("token")).where(F.col("token").isNotNull())
    counts = words.groupBy("channel", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("channel").orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("channel", "rank", "token", "occurrences")


def lexicon_coverage(results: DataFrame, lexicon: Column) -> DataFrame:
    """Per channel: rows, rows with a lexicon token, tokens and lexicon tokens."""
    toks = tokens(F.col("text"))
    found = F.size(F.filter(toks, lambda t: valence(lexicon, t).isNotNull()))
    per_row = results.select("channel", F.size(toks).alias("_t"), found.alias("_f"))
    return per_row.groupBy("channel").agg(
        F.count(F.lit(1)).alias("messages"),
        _count_if(F.col("_f") > 0).alias("covered"),
        F.sum("_t").cast("long").alias("tokens"),
        F.sum("_f").cast("long").alias("lexicon_tokens"),
    ).withColumn("coverage", F.col("covered") / F.col("messages"))


def _three_decimals(x: Column) -> Column:
    # round() is half away from zero; adding 0.0 turns -0.0 into 0.0.
    return F.format_string("%.3f", F.round(x, 3) + F.lit(0.0))


def format_result_summary(results: DataFrame) -> DataFrame:
    line = F.concat(F.lit("Sentiment for '"), F.coalesce(F.col("text"), F.lit("null")), F.lit("' is "),
                    _three_decimals(F.col("score")), F.lit(" with a magnitude of "),
                    _three_decimals(F.col("magnitude")))
    return results.select("timestamp", "channel", line.alias("line"))


def write_summary_lines(summary: DataFrame, path: str) -> None:
    """Write summary lines to a text sink (one line per row; texts may span lines)."""
    summary.select("line").write.mode("overwrite").text(path)
