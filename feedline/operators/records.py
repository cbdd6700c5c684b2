"""Per-record operators on change topics: decode, quarantine, encode, filter, re-key, reshape.

All of them are narrow (no shuffle) and work the same on a batch table and on a
stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.changes import encode_change, with_decoded
from feedline.schemas import CHANGE_FIELDS
from feedline.sources.topics import unwrap

POSITION = ["partition", "offset", "record_ts"]


def decode_topic(envelope: DataFrame) -> DataFrame:
    """Unwrap and decode every record: position, record time, text, validity and the six fields."""
    return with_decoded(unwrap(envelope), "text")


def decoded(records: DataFrame) -> DataFrame:
    """Typed rows of the records that decode, with their position and record time."""
    return records.filter("valid").select(*POSITION, *CHANGE_FIELDS)


def rejects(records: DataFrame) -> DataFrame:
    """Records that do not decode, each with its text, the reason and the failing field."""
    return records.filter(~F.col("valid")).select(
        *POSITION, F.col("text").alias("value"), "reason", "field")


def has_timestamp(changes: DataFrame) -> DataFrame:
    """Changes that carry a payload time; the id may be missing."""
    return changes.filter(F.col("timestamp").isNotNull())


def storable(changes: DataFrame) -> DataFrame:
    """Changes with both an id and a payload time, the ones a keyed store accepts."""
    return changes.dropna(subset=["id", "timestamp"])


def encode(changes: DataFrame, *keep: str) -> DataFrame:
    """Compact JSON of each change as ``value``, keeping the ``keep`` columns."""
    value = encode_change(*[F.col(c) for c in CHANGE_FIELDS])
    return changes.select(*keep, value.alias("value"))


def rekey(records: DataFrame, key: F.Column) -> DataFrame:
    """Same records, keyed by ``key`` (for example the server name); the value text is unchanged."""
    return records.filter("valid").select("partition", "offset", key.alias("key"), F.col("text").alias("value"))


def table_row(changes: DataFrame) -> DataFrame:
    """Shape changes as keyed-table rows: text id and flag, payload time as an instant."""
    return changes.select(
        *[c for c in POSITION if c in changes.columns],
        F.col("id").cast("string").alias("id"),
        F.timestamp_seconds("timestamp").alias("timestamp"),
        "user", "server_name",
        F.col("bot").cast("string").alias("bot"),
        "title",
    )


def kv_record(changes: DataFrame, namespace: str = "wikipedia", set_name: str = "changes") -> DataFrame:
    """Shape changes as key-value records: key parts (namespace, set, id) plus five bins."""
    return changes.select(
        *[c for c in POSITION if c in changes.columns],
        F.lit(namespace).alias("namespace"), F.lit(set_name).alias("set_name"), "id",
        "user", "server_name", "title", "bot", "timestamp",
    )
