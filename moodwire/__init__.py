"""moodwire: chat-sentiment ETL on Apache Spark.

Turns saved chat-API responses into per-channel JSON archives, parses message
payloads from archive files or a queue stream (setting malformed input aside
with a reason instead of failing), scores every message with a swappable
sentiment model, and writes rows with UTC second timestamps to a result table:
replacing its rows in batch mode and appending in streaming mode. Batch and
streaming share the same DataFrame transformations.
"""

__version__ = "0.1.0"
