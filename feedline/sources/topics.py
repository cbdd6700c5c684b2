"""Topic readers in the transport-envelope schema.

A topic is read through a format and options. With a Kafka connector on the class
path, ``format="kafka"`` plus ``kafka.bootstrap.servers``/``subscribe`` options read
the live topic; offline, a topic dump is a Parquet folder in the same envelope
schema. Either way the schema is given, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.schemas import ENVELOPE


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Batch read of a topic dump (or, with ``fmt='kafka'``, of a live topic)."""
    reader = spark.read.format(fmt).options(**options)
    if fmt == "kafka":
        return reader.load()
    return reader.schema(ENVELOPE).load(path)


def watched(path: str) -> str:
    """A pattern that matches exactly ``path``. File streams take a plain path for a folder, but read whatever a pattern matches."""
    path = path.rstrip("/")
    return path if any(c in path for c in "*?[{") else f"{path[:-1]}[{path[-1]}]"


def read_topic_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Streaming read of a topic in the envelope schema.

    For a dump, ``path`` may be a single file, a folder of part files or a pattern; see ``watched``.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        return reader.load()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.schema(ENVELOPE).load(watched(path))


def unwrap(envelope: DataFrame) -> DataFrame:
    """Take the payload out of the envelope as text, keeping its topic position and record time.

    The envelope's ``timestamp`` becomes ``record_ts`` so it cannot clash with the
    payload field of the same name.
    """
    return envelope.select(
        "partition", "offset",
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("text"),
    )


def scan_text(envelope: DataFrame) -> DataFrame:
    """Every record as it came, key and value as UTF-8 text, record time renamed."""
    return envelope.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset",
        F.col("timestamp").alias("record_ts"),
        "timestampType",
    )


def inspect_lines(envelope: DataFrame) -> DataFrame:
    """One inspection line per record: topic, partition, offset, key, payload size and payload.

    Size is the payload length in bytes, -1 for a null payload; null key or
    payload print as empty text.
    """
    size = F.when(F.col("value").isNull(), F.lit(-1)).otherwise(F.octet_length("value"))
    line = F.format_string(
        "Topic %s[%d], offset: %d, key: %s, payload: %d bytes: %s",
        F.col("topic"), F.col("partition"), F.col("offset"),
        F.coalesce(F.col("key").cast("string"), F.lit("")),
        size, F.coalesce(F.col("value").cast("string"), F.lit("")),
    )
    return envelope.select("partition", "offset", line.alias("line"))
