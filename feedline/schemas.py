"""Schemas of the records the jobs read and write, declared once and never inferred."""

from pyspark.sql import types as T

# Transport envelope of a topic record, as a topic dump or Spark's Kafka source yields it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The six-field change record. bot, server_name, title and user are required; id and timestamp are optional.
CHANGE_FIELDS = ["bot", "id", "server_name", "timestamp", "title", "user"]
REQUIRED_FIELDS = {"bot": "BOOLEAN", "server_name": "STRING", "title": "STRING", "user": "STRING"}

CHANGE = T.StructType([
    T.StructField("bot", T.BooleanType()),
    T.StructField("id", T.LongType()),
    T.StructField("server_name", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("user", T.StringType()),
])

# Captured server-sent-event frames, one row per frame.
FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("capture", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("frame", T.StringType()),
])

# The keyed change table: every column is text except the payload time.
KEYED_TABLE_COLUMNS = [
    ("id", "STRING", True),
    ("timestamp", "TIMESTAMP", False),
    ("user", "STRING", False),
    ("server_name", "STRING", False),
    ("bot", "STRING", False),
    ("title", "STRING", False),
]

KEYED_TABLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("user", T.StringType()),
    T.StructField("server_name", T.StringType()),
    T.StructField("bot", T.StringType()),
    T.StructField("title", T.StringType()),
])

# Arrival order of a write: later record time wins, then partition, then offset.
ARRIVAL = ["record_ts", "partition", "offset"]

# Downloaded files, shaped like Spark's binaryFile listing.
FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

DOWNLOAD_LIST = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])
