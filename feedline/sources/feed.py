"""Captured server-sent-event feeds: one row per frame, payload taken from its ``data:`` lines.

Captures are read in parallel over files; frames are rows, so the extraction is
a per-row column expression with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.schemas import FRAMES


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of captured frames with their declared schema."""
    return spark.read.schema(FRAMES).parquet(path)


def frame_payload(frame: F.Column) -> F.Column:
    """The data payload of a frame, or null when it has no ``data:`` line.

    Lines end in ``\\n`` or ``\\r\\n``. Each ``data:`` line loses that prefix and at
    most one following space; the lines join with ``\\n`` in frame order. Event,
    id, retry and comment lines are ignored.
    """
    lines = F.transform(F.split(frame, "\n"), lambda x: F.regexp_replace(x, r"\r\z", ""))
    data = F.filter(lines, lambda x: x.startswith("data:"))
    stripped = F.transform(data, lambda x: F.regexp_replace(x, "^data: ?", ""))
    return F.when(F.size(data) > 0, F.array_join(stripped, "\n"))


def with_payload(frames: DataFrame) -> DataFrame:
    """Frames that carry data, with their ``payload``."""
    return frames.withColumn("payload", frame_payload(F.col("frame"))).filter(F.col("payload").isNotNull())
