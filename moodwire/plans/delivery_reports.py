"""Stream-health reports over the saved queue deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import deliveries as D
from moodwire.sources.tables import read_payload_table


def _deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_payload_table(spark, base_dir, "stream_deliveries")


def delivery_latency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact p50/p95/p99/max delivery delay per publish hour."""
    return D.delivery_latency_report(_deliveries(spark, base_dir))


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads delivered more than once, redelivered or republished."""
    return D.redelivery_report(_deliveries(spark, base_dir))


def replayed_message_report(spark: SparkSession, base_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Streamed messages far older than their publish time, such as replays."""
    return D.replayed_message_report(_deliveries(spark, base_dir), threshold_seconds)


def payload_fault_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected and cut payloads per day and reason."""
    return D.payload_fault_report(_deliveries(spark, base_dir))


def windowed_delivery_counts(spark: SparkSession, base_dir: str, window_seconds: int = 5) -> DataFrame:
    """Deliveries, rejections and messages per fixed arrival window."""
    return D.windowed_delivery_counts(_deliveries(spark, base_dir), window_seconds)
