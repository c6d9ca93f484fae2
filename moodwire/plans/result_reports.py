"""Reports over the saved sentiment result table, as the dashboard reads it.

Each function takes the session and the folder of saved tables and returns
the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodwire.config import new_work_dir
from moodwire.operators import results as R
from moodwire.operators.lexicon import normalized_lexicon
from moodwire.operators.score import LexiconScorer
from moodwire.sources.tables import read_table


def result_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sentiment_output").select(
        "timestamp", "channel", "text", "score", "magnitude")


def channel_daily_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily message count, mean score and magnitude, and sign counts per channel."""
    return R.channel_daily_sentiment(result_table(spark, base_dir))


def channel_sentiment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One overall sentiment line per channel."""
    return R.channel_sentiment_summary(result_table(spark, base_dir))


def hourly_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message volume and mean score by ISO weekday and UTC hour."""
    return R.hourly_activity_profile(result_table(spark, base_dir))


def rolling_7day_channel_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day trailing message count and mean score per channel and active day."""
    return R.rolling_7day_channel_sentiment(result_table(spark, base_dir))


def top_negative_messages(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most negative distinct messages of each channel."""
    return R.top_negative_messages(result_table(spark, base_dir), k)


def mixed_sentiment_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a near-zero score but a high magnitude: strong, opposing feelings."""
    return R.mixed_sentiment_messages(result_table(spark, base_dir))


def weekly_negative_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of negative rows per channel and ISO week (weeks start on Monday)."""
    return R.weekly_negative_share(result_table(spark, base_dir))


def sentiment_shift_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channels whose weekly mean score fell by 0.2 or more from the week before."""
    return R.sentiment_shift_alerts(result_table(spark, base_dir))


def channel_activity_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank of channels by message count within each month, with their share."""
    return R.channel_activity_rank(result_table(spark, base_dir))


def daily_volume_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day change of message volume and mean score across all channels."""
    return R.daily_volume_change(result_table(spark, base_dir))


def approx_distinct_texts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct texts per channel and day."""
    return R.approx_distinct_texts_daily(result_table(spark, base_dir))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th score percentiles per channel."""
    return R.approx_score_quantiles(result_table(spark, base_dir))


def sampled_channel_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score per channel estimated from a reproducible 1% hash sample."""
    return R.sampled_channel_sentiment(result_table(spark, base_dir))


def cross_channel_duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical trimmed texts posted in two or more channels."""
    return R.cross_channel_duplicate_texts(result_table(spark, base_dir))


def emoji_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emoji code uses per channel, with the code's lexicon valence."""
    lexicon = normalized_lexicon(read_table(spark, base_dir, "lexicon"))
    return R.emoji_usage(result_table(spark, base_dir), lexicon)


def link_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked host names per channel."""
    return R.link_domains(result_table(spark, base_dir))


def message_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message counts per channel in power-of-two length buckets."""
    return R.message_length_histogram(result_table(spark, base_dir))


def top_terms_per_channel(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words of each channel, markup left out."""
    return R.top_terms_per_channel(result_table(spark, base_dir), k)


def lexicon_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel, how many messages and tokens the lexicon covers."""
    lexicon = read_table(spark, base_dir, "lexicon")
    return R.lexicon_coverage(result_table(spark, base_dir), LexiconScorer(lexicon).map_column())


def format_result_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One readable line per result row (text, score, magnitude), also written to a text sink."""
    summary = R.format_result_summary(result_table(spark, base_dir))
    R.write_summary_lines(summary, out_dir or new_work_dir(spark, "result-summary"))
    return summary


def near_duplicate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of near-identical texts (Jaccard >= 0.8 on token triples), such as bot posts."""
    from moodwire.operators.similarity import near_duplicate_clusters as clusters

    return clusters(result_table(spark, base_dir))


def channel_sentiment_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel profiles: k-means clusters of each channel's daily sentiment behaviour."""
    from moodwire.operators.profiles import channel_profiles

    return channel_profiles(result_table(spark, base_dir))
