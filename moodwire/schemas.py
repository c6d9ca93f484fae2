"""Explicit schemas of every input and output the jobs touch."""

from pyspark.sql import types as T

# Fields of one chat message inside a payload, in the order archives write them.
MESSAGE_FIELDS = ["timestamp", "text", "channel"]

ARCHIVE_MESSAGE = T.StructType([T.StructField(name, T.StringType()) for name in MESSAGE_FIELDS])
ARCHIVE_MESSAGES = T.ArrayType(ARCHIVE_MESSAGE)

# A payload read for validation: every element as a map of JSON values.
PAYLOAD_SHAPE = T.ArrayType(T.MapType(T.StringType(), T.VariantType()))

PARSED_MESSAGE = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("ts_seconds", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("channel", T.StringType()),
])

# Columns of the sentiment result table, in table order.
RESULT_COLUMNS = ["timestamp", "channel", "text", "score", "magnitude"]
RESULT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("magnitude", T.DoubleType()),
])

DELIVERY_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()),
])

ARCHIVE_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("valence", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("raw", T.StringType()),
    T.StructField("lost", T.StringType()),
    T.StructField("kept", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

# Parts of a saved channel-list response that the export reads.
CHANNEL_LIST_BODY = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("channels", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_archived", T.BooleanType()),
    ]))),
    T.StructField("response_metadata", T.StructType([T.StructField("next_cursor", T.StringType())])),
])

# Parts of a saved channel-history response that the export reads.
HISTORY_MESSAGE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("subtype", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("thread_ts", T.StringType()),
    T.StructField("reply_count", T.IntegerType()),
    T.StructField("edited", T.StringType()),
])
HISTORY_BODY = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("messages", T.ArrayType(HISTORY_MESSAGE)),
    T.StructField("has_more", T.BooleanType()),
])
