"""End-to-end Structured Streaming jobs.

Every job reads its topic or capture folder as a stream in a declared schema,
keeps its position and state in its own checkpoint folder (so a restart resumes
where it stopped, with window state), and writes through a sink that is safe to
replay: ``foreachBatch`` writers overwrite the partition of their batch id, so
a micro-batch that runs twice after a failure leaves the same files.

Rejected records never stop a job. Jobs that write through ``foreachBatch``
(feed, numbers, keyed tables) decode each micro-batch once and write its
rejects with their reason in the same batch; the windowed jobs, whose batches
hold aggregates, run ``change_quarantine`` beside them over the same source.

``trigger`` defaults to ``availableNow`` (process what is there, then stop),
which turns a job into a replayable batch over a bounded dump; pass
``{"processingTime": "10 seconds"}`` to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedline.functions.changes import encode_change, with_decoded
from feedline.functions.numbers import multiply_wrapping, parse_int32, reject_reason
from feedline.functions.timefmt import report_line, window_label
from feedline.operators import latest, records
from feedline.schemas import ARRIVAL, CHANGE_FIELDS, FRAMES
from feedline.session import read_or_none
from feedline.sinks import tables
from feedline.sinks.topics import folder_writer
from feedline.sources.feed import with_payload
from feedline.sources.topics import read_topic_stream, scan_text, watched

DEFAULT_TRIGGER = {"availableNow": True}


def _start(stream: DataFrame, checkpoint: str, trigger: dict | None, *, batch: Callable | None = None,
           fmt: str | None = None, path: str | None = None, mode: str = "append", name: str | None = None,
           options: dict | None = None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if options:
        writer = writer.options(**options)
    if batch is not None:
        return writer.foreachBatch(batch).start()
    return writer.format(fmt).start(path)


def run(*queries: StreamingQuery) -> StreamingQuery:
    """Wait for bounded (``availableNow``) queries to finish; raise the first error. Returns the last query."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {query.exception()}")
    return queries[-1]


def _source(spark: SparkSession, source: str, source_format: str, partitions: int | None,
            source_options: dict) -> DataFrame:
    """The topic as a stream; ``partitions`` rebalances each micro-batch of an under-split file dump."""
    stream = read_topic_stream(spark, source, source_format, **source_options)
    return stream.repartition(partitions) if partitions else stream


def _overwrite_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")


# ---------------------------------------------------------------- topic scan

def topic_scan(spark: SparkSession, source: str, out: str, checkpoint: str, trigger: dict | None = None,
               source_format: str = "parquet", partitions: int | None = None,
                      **source_options: str) -> StreamingQuery:
    """Stream every record of a topic as it came, key and value as text, into a Parquet folder."""
    stream = scan_text(_source(spark, source, source_format, partitions, source_options))
    return _start(stream, checkpoint, trigger, fmt="parquet", path=out, name="topic_scan")


# ---------------------------------------------------------------- copies

def deduplicate_topic(spark: SparkSession, source: str, out: str, seen: str, checkpoint: str, topic: str = "unique-changes",
                      trigger: dict | None = None, writer: tables.BatchWriter | None = None,
                      source_format: str = "parquet", partitions: int | None = None, **source_options: str) -> StreamingQuery:
    """Republish a topic without the copies that producer retries leave behind.

    Records are copies if key, value and record time are equal byte for byte, wherever they lie in the topic. Folder ``seen``
    keeps a digest of every published record, by hour of record time; a batch reads the hours that its own records fall
    in. So a copy is recognised however late it comes, also after a restart, and no late record is lost. Hours
    that no producer will send again can be removed from it. ``writer`` replaces the topic folder, for example with
    ``topics.kafka_writer``.
    """
    env = _source(spark, source, source_format, partitions, source_options)
    part = lambda c: F.coalesce(F.sha2(F.col(c), 256), F.lit(""))
    stream = env.select("key", "value", F.lit(topic).alias("topic"), F.col("timestamp").alias("record_ts"),
                        F.unhex(F.sha2(F.concat(part("key"), F.lit("|"), part("value")), 256)).alias("digest"),
                        F.floor(F.unix_micros("timestamp") / 3_600_000_000).alias("hour"))
    publish = writer or folder_writer(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        once = batch.dropDuplicates(["record_ts", "digest"])
        before = read_or_none(batch.sparkSession, seen)
        if before is not None:
            hours = [r.hour for r in batch.select("hour").distinct().collect()]  # as many as the batch spans
            before = before.filter(F.col("hour").isin(hours) & (F.col("batch_id") < batch_id))  # a replay has its own digests there
            once = once.join(before.select("record_ts", "digest"), ["record_ts", "digest"], "left_anti")
        once = once.persist()
        try:
            publish(once.select("key", "value", "topic", "record_ts"), batch_id)
            once.select("record_ts", "digest", "hour").write.mode("overwrite").partitionBy("hour").parquet(f"{seen}/batch_id={batch_id}")
        finally:
            once.unpersist()

    return _start(stream, checkpoint, trigger, batch=write, name="deduplicate_topic")


# ---------------------------------------------------------------- quarantine

def change_quarantine(spark: SparkSession, source: str, out: str, checkpoint: str, trigger: dict | None = None,
                      source_format: str = "parquet", partitions: int | None = None,
                      **source_options: str) -> StreamingQuery:
    """Write the change records that do not decode, with reason and failing field."""
    stream = records.rejects(records.decode_topic(_source(spark, source, source_format, partitions, source_options)))
    return _start(stream, checkpoint, trigger, fmt="parquet", path=out, name="change_quarantine")


# ---------------------------------------------------------------- decoded change table

def decode_to_table(spark: SparkSession, source: str, out: str, rejects_out: str, checkpoint: str,
                    trigger: dict | None = None, source_format: str = "parquet", partitions: int | None = None,
                    **source_options: str) -> StreamingQuery:
    """Decode the change topic once into a typed change table and its quarantine.

    Each micro-batch is decoded once and written as ``out/batch_id=N`` (typed
    changes with position and record time) and ``rejects_out/batch_id=N``.
    Several consumers can then read the typed table instead of each decoding
    the raw JSON again.
    """
    stream = records.decode_topic(_source(spark, source, source_format, partitions, source_options))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _overwrite_batch(records.rejects(batch), rejects_out, batch_id)
            _overwrite_batch(records.decoded(batch), out, batch_id)
        finally:
            batch.unpersist()

    return _start(stream, checkpoint, trigger, batch=write, name="decode_to_table")


# ---------------------------------------------------------------- feed to topic

def feed_to_topic(spark: SparkSession, frames: str, topic_out: str, rejects_out: str, checkpoint: str,
                  topic: str = "wiki-changes", trigger: dict | None = None,
                  writer: tables.BatchWriter | None = None, partitions: int | None = None) -> StreamingQuery:
    """Turn captured feed frames into change records keyed by user, as compact six-field JSON.

    Each micro-batch is decoded once (cached), then accepted records go to the
    topic sink and rejects to the quarantine folder. A failing write raises, so
    the batch fails and is retried from the checkpoint. ``writer`` replaces the
    topic sink, for example with a Kafka write.
    """
    frames_stream = spark.readStream.schema(FRAMES).parquet(watched(frames))
    if partitions:
        frames_stream = frames_stream.repartition(partitions)
    stream = with_decoded(with_payload(frames_stream), "payload")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            accepted = batch.filter("valid").select(
                "frame_id", F.col("user").alias("key"),
                encode_change(*[F.col(c) for c in CHANGE_FIELDS]).alias("value"), F.lit(topic).alias("topic"))
            if writer is not None:
                writer(accepted, batch_id)
            else:
                _overwrite_batch(accepted, topic_out, batch_id)
            rejected = batch.filter(~F.col("valid")).select("frame_id", "capture", "payload", "reason", "field")
            _overwrite_batch(rejected, rejects_out, batch_id)
        finally:
            batch.unpersist()

    return _start(stream, checkpoint, trigger, batch=write, name="feed_to_topic")


# ---------------------------------------------------------------- numbers

def multiply_numbers(spark: SparkSession, source: str, out: str, rejects_out: str, checkpoint: str,
                     factor: int = 10, topic: str = "multiplied-random-numbers", trigger: dict | None = None,
                     source_format: str = "parquet", partitions: int | None = None,
                      **source_options: str) -> StreamingQuery:
    """Multiply each keyed number by ``factor`` with 32-bit wrap-around; quarantine values that are not 32-bit integers."""
    env = _source(spark, source, source_format, partitions, source_options)
    stream = env.select("partition", "offset", F.col("key").cast("string").alias("key"),
                        F.col("value").cast("string").alias("text"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            parsed = batch.withColumn("_n", parse_int32(F.col("text")))
            accepted = parsed.filter(F.col("_n").isNotNull()).select(
                "partition", "offset", "key", multiply_wrapping(F.col("_n"), factor).cast("string").alias("value"),
                F.lit(topic).alias("topic"))
            _overwrite_batch(accepted, out, batch_id)
            rejected = parsed.filter(F.col("_n").isNull()).select(
                "partition", "offset", "key", F.col("text").alias("value"), reject_reason(F.col("text")).alias("reason"))
            _overwrite_batch(rejected, rejects_out, batch_id)
        finally:
            batch.unpersist()

    return _start(stream, checkpoint, trigger, batch=write, name="multiply_numbers")


# ---------------------------------------------------------------- windowed distinct users

def windowed_users_stream(changes: DataFrame, size: str, slide: str | None, lateness: str) -> DataFrame:
    """Exact distinct users per server and record-time window, updated as records arrive.

    The state has one small entry for every user seen in a server's window, and one running count for the window, so
    no entry grows with a busy server. Records later than ``lateness`` behind the latest record time are dropped; windows
    close once the watermark passes their end, which bounds the state.
    """
    win = F.window("record_ts", size, slide) if slide else F.window("record_ts", size)
    seen = (changes.withWatermark("record_ts", lateness).select("server_name", "user", win.alias("w"))
            .dropDuplicates(["server_name", "user", "w"]))
    return (seen.groupBy("server_name", "w").agg(F.count(F.lit(1)).alias("users"))
            .select("server_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "users"))


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that a stopped job over ``windowed_users_stream`` still holds open, with their counts, from its state."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    counts = operators.filter(F.col("operatorName") == "stateStoreSave").select("operatorId").first()
    state = spark.read.format("statestore").option("operatorId", counts[0]).load(checkpoint)
    return state.select("key.server_name", F.col("key.w.start").alias("window_start"), F.col("key.w.end").alias("window_end"),
                        F.col("value.count").alias("users"))


def window_updates(spark: SparkSession, source: str, out: str, checkpoint: str, size: str = "5 minutes",
                   slide: str | None = "1 minute", lateness: str = "1 day", trigger: dict | None = None,
                   source_format: str = "parquet", partitions: int | None = None,
                      **source_options: str) -> StreamingQuery:
    """Update-mode job: each micro-batch writes the windows it changed, with their current count.

    The latest update per (server, window) is the window's count; see
    ``latest_window_counts``.
    """
    changes = records.decoded(records.decode_topic(_source(spark, source, source_format, partitions, source_options)))
    stream = windowed_users_stream(changes, size, slide, lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch.withColumn("update_batch", F.lit(batch_id).cast("bigint")), out, batch_id)

    return _start(stream, checkpoint, trigger, batch=write, mode="update", name="window_updates")


def latest_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current count per (server, window) from the updates a ``window_updates`` job wrote."""
    updates = spark.read.parquet(out).drop("batch_id")
    return latest.latest_per_key(
        updates.withColumn("_k", F.struct("server_name", "window_start")), "_k", ["update_batch"]
    ).select("server_name", "window_start", "window_end", "users")


def change_statistics(spark: SparkSession, source: str, out: str, checkpoint: str, lateness: str = "1 day",
                      trigger: dict | None = None, writer: tables.BatchWriter | None = None,
                      source_format: str = "parquet", partitions: int | None = None,
                      **source_options: str) -> StreamingQuery:
    """Publish (window label, distinct-user count as text) for 5-minute windows every minute, as they change.

    Each update is a record keyed by ``<server> : <start> -> <end>``; the last
    record per key is the window's count, as in a compacted topic.
    """
    changes = records.decoded(records.decode_topic(_source(spark, source, source_format, partitions, source_options)))
    counts = windowed_users_stream(changes, "5 minutes", "1 minute", lateness)
    stream = counts.select(window_label(F.col("server_name"), F.col("window_start"), F.col("window_end")).alias("key"),
                           F.col("users").cast("string").alias("value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        published = batch.withColumn("update_batch", F.lit(batch_id).cast("bigint"))
        if writer is not None:
            writer(published, batch_id)
        else:
            _overwrite_batch(published, out, batch_id)

    return _start(stream, checkpoint, trigger, batch=write, mode="update", name="change_statistics")


def latest_by_key(spark: SparkSession, out: str) -> DataFrame:
    """The last published value per key of a topic folder written in update batches."""
    published = spark.read.parquet(out).drop("batch_id")
    return latest.latest_per_key(published, "key", ["update_batch"]).select("key", "value")


# ---------------------------------------------------------------- interval report

def _report_lines(counts: DataFrame) -> DataFrame:
    return counts.select(report_line(F.col("window_start"), F.col("window_end"), F.col("server_name"), F.col("users")).alias("value"))


def interval_report(spark: SparkSession, source: str, out: str, checkpoint: str, period: str = "10 seconds",
                    lateness: str = "1 day", trigger: dict | None = None,
                    source_format: str = "parquet", partitions: int | None = None,
                      **source_options: str) -> StreamingQuery:
    """Append one text line per server and closed interval: ``<start> -> <end> -> <server> -> <users>``.

    Only changes with a payload time count. A line is written once, when the
    watermark passes the end of its interval, so no line is ever rewritten.
    """
    changes = records.has_timestamp(
        records.decoded(records.decode_topic(_source(spark, source, source_format, partitions, source_options))))
    counts = windowed_users_stream(changes, period, None, lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch, out, batch_id, fmt="text")

    return _start(_report_lines(counts), checkpoint, trigger, batch=write, mode="append", name="interval_report")


def close_open_intervals(spark: SparkSession, checkpoint: str, out: str) -> None:
    """At the end of a bounded input, write the lines of the intervals that the watermark has not yet closed.

    They come from the state of the ``interval_report`` job with this checkpoint, so the input is not read again. The lines
    replace those of an earlier call: should the job go on, intervals that close later are written by the job.
    """
    _report_lines(open_windows(spark, checkpoint)).write.mode("overwrite").text(f"{out}/batch_id=final")


def read_report(spark: SparkSession, out: str) -> DataFrame | None:
    """The report lines written so far, or None when nothing has been written."""
    try:
        return spark.read.text(out).select("value")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


# ---------------------------------------------------------------- keyed tables

def _table_job(stream: DataFrame, shape, sink: tables.BatchWriter, rejects_out: str | None, checkpoint: str,
               trigger: dict | None, name: str) -> StreamingQuery:
    """Decode each micro-batch once; write its rejects and upsert its storable changes."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if rejects_out is not None:
                _overwrite_batch(records.rejects(batch), rejects_out, batch_id)
            sink(shape(records.storable(records.decoded(batch))), batch_id)
        finally:
            batch.unpersist()

    return _start(stream, checkpoint, trigger, batch=write, name=name)


def topic_to_table(spark: SparkSession, source: str, table: str, checkpoint: str, rejects_out: str | None = None,
                   trigger: dict | None = None, writer: tables.BatchWriter | None = None,
                   source_format: str = "parquet", partitions: int | None = None,
                   **source_options: str) -> StreamingQuery:
    """Maintain the keyed change table: each batch upserts the latest storable write per id.

    Rows carry their arrival columns so that readers pick the latest write per
    id across batches; see ``tables.read_latest``. Undecodable records go to
    ``rejects_out``.
    """
    stream = records.decode_topic(_source(spark, source, source_format, partitions, source_options))
    sink = writer or tables.parquet_writer(table, "id", ARRIVAL)
    return _table_job(stream, records.table_row, sink, rejects_out, checkpoint, trigger, "topic_to_table")


def topic_to_ttl_table(spark: SparkSession, source: str, table: str, checkpoint: str, rejects_out: str | None = None,
                       ttl_seconds: int = 3600, until: str | None = None, namespace: str = "wikipedia",
                       set_name: str = "changes", trigger: dict | None = None,
                       writer: tables.BatchWriter | None = None, source_format: str = "parquet",
                       partitions: int | None = None, **source_options: str) -> StreamingQuery:
    """Put each storable change by id with an expiry ``ttl`` after its write; every write restarts it.

    ``until`` (a UTC timestamp text) stops applying writes made after it, which
    replays the table as it stood at that time. Undecodable records go to
    ``rejects_out``.
    """
    stream = records.decode_topic(_source(spark, source, source_format, partitions, source_options))

    def shape(changes: DataFrame) -> DataFrame:
        writes = records.kv_record(changes, namespace, set_name)
        if until is not None:
            writes = writes.filter(F.col("record_ts") <= F.to_timestamp(F.lit(until)))
        return latest.with_expiry(writes, "record_ts", ttl_seconds)

    sink = writer or tables.parquet_writer(table, "id", ARRIVAL)
    return _table_job(stream, shape, sink, rejects_out, checkpoint, trigger, "topic_to_ttl_table")
