"""Topic sinks for ``foreachBatch`` jobs: a topic folder offline, or a Kafka topic through Spark's connector.

A writer is a callable ``(DataFrame, batch_id) -> None``. A failed write raises,
so the micro-batch fails and is retried from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.sinks.tables import BatchWriter


def folder_writer(path: str) -> BatchWriter:
    """Write each micro-batch as Parquet under ``path/batch_id=N``, overwriting on replay."""
    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def kafka_writer(topic: str, **kafka_options: str) -> BatchWriter:
    """Publish each micro-batch's ``key`` and ``value`` columns (as text) to a Kafka topic.

    ``kafka_options`` are the connector's options, such as
    ``{"kafka.bootstrap.servers": "...", "kafka.acks": "1"}``. Needs the Kafka
    connector on the class path. Kafka delivery is at least once: a replayed
    batch may publish its records again.
    """
    def write(rows: DataFrame, batch_id: int) -> None:
        (rows.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
         .write.format("kafka").options(**kafka_options).option("topic", topic).save())
    return write
