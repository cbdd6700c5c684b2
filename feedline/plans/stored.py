"""The stored change tables: latest write per id, the expiring table, and the history of every id.

The streaming jobs keep their tables between calls, so a call reads only what the topic has gained since, and several
queries look at one table from different sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators import latest, records
from feedline.operators.history import versions
from feedline.schemas import ARRIVAL, KEYED_TABLE
from feedline.session import fingerprint, job_dir, read_or_none, source_dir, table_path
from feedline.sinks import tables
from feedline.sources.topics import read_topic
from feedline.streaming import jobs

NAMESPACE = "wikipedia"
TABLE = "changes"
TTL_SECONDS = 3600
# Time at which the expiring table is read by default: the end of the captured stream span (UTC).
DEFAULT_AS_OF = "2024-03-04 06:00:00"
TTL_COLUMNS = ["namespace", "set_name", "id", "user", "server_name", "title", "bot", "timestamp", "expires_at"]


# ---------------------------------------------------------------- latest write per id

def _change_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """The latest write per id with its arrival columns, after the job has read what is new, and the job's folder."""
    source = table_path(data_dir, "change_log")
    base = job_dir(spark, "topic_to_table", source)
    jobs.run(jobs.topic_to_table(spark, source, f"{base}/table", f"{base}/checkpoint", rejects_out=f"{base}/rejects"))
    return tables.read_latest(spark, f"{base}/table", "id", ARRIVAL), base


def keyed_upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table's storage form: the latest write per id, with the arrival columns that made it win."""
    return _change_table(spark, data_dir)[0].select(*KEYED_TABLE.fieldNames(), *ARRIVAL)


def create_changes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare namespace and keyed table over the stored rows, which are copied once and then kept; list its columns."""
    stored = table_path(data_dir, "change_rows")
    location = f"{source_dir(spark, 'changes_table', stored)}/stored"
    if read_or_none(spark, location) is None:
        spark.read.schema(KEYED_TABLE).parquet(stored).write.parquet(location)
    return tables.create_keyed_table(spark, NAMESPACE, TABLE, location)


def topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed change table the streaming job maintains: latest written row per id. The declared table then holds it too."""
    rows, base = _change_table(spark, data_dir)
    rows = rows.select(*KEYED_TABLE.fieldNames())
    tables.create_keyed_table(spark, NAMESPACE, TABLE, f"{base}/declared/empty")
    tables.publish(spark, NAMESPACE, TABLE, rows, f"{base}/declared", f"{base} {tables.last_batch(spark, f'{base}/table')}")
    return rows


def merge_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's latest write per id into the stored keyed table and read the result back.

    The stored rows are the table's first batch. They have no arrival, so any write of the topic is later; other ids keep
    their stored row exactly.
    """
    source, stored = table_path(data_dir, "change_log"), table_path(data_dir, "change_rows")
    base = job_dir(spark, "merge_into_table", source, fingerprint(spark, stored))
    if read_or_none(spark, f"{base}/table/batch_id=-1") is None:
        unknown = [F.lit(None).cast(kind).alias(c) for c, kind in zip(ARRIVAL, ("timestamp", "int", "long"))]
        rows = spark.read.schema(KEYED_TABLE).parquet(stored).select(*unknown, "*")
        tables.write_batch(rows, f"{base}/table", -1, "id", ARRIVAL)
    jobs.run(jobs.topic_to_table(spark, source, f"{base}/table", f"{base}/checkpoint", rejects_out=f"{base}/rejects"))
    return tables.read_latest(spark, f"{base}/table", "id", ARRIVAL).select(*KEYED_TABLE.fieldNames())


def changes_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that each id of the keyed table has had, with the time it held: stored row first, then the topic's writes."""
    source, stored = table_path(data_dir, "change_log"), table_path(data_dir, "change_rows")
    folder = f"{source_dir(spark, 'changes_table_history', source, stored)}/{fingerprint(spark, source, stored)}"
    if read_or_none(spark, folder) is None:
        writes = records.table_row(records.storable(records.decoded(records.decode_topic(read_topic(spark, source)))))
        rows = writes.unionByName(spark.read.schema(KEYED_TABLE).parquet(stored), allowMissingColumns=True)
        versions(rows, "id", "record_ts", ARRIVAL, [c for c in KEYED_TABLE.fieldNames() if c != "id"]).write.parquet(folder)
    return spark.read.parquet(folder)


# ---------------------------------------------------------------- expiring table

def _expiring_table(spark: SparkSession, data_dir: str, as_of: str | None) -> str:
    """Put every write up to ``as_of`` into the expiring table, and return the job's folder.

    Beside ``table``, which compaction thins out, the job counts the ``writes`` of every hour, and keeps in ``newest`` when and where
    each id was last written.
    """
    source = table_path(data_dir, "change_log")
    base = job_dir(spark, "topic_to_ttl_table", source, str(as_of))
    put = tables.parquet_writer(f"{base}/table", "id", ARRIVAL, arrivals=f"{base}/newest")

    def write(rows: DataFrame, batch_id: int) -> None:
        put(rows, batch_id)
        hours = rows.groupBy(F.window("record_ts", "1 hour").start.alias("hour")).agg(F.count(F.lit(1)).alias("writes"))
        hours.write.mode("overwrite").parquet(f"{base}/writes/batch_id={batch_id}")

    jobs.run(jobs.topic_to_ttl_table(spark, source, f"{base}/table", f"{base}/checkpoint", rejects_out=f"{base}/rejects",
                                     ttl_seconds=TTL_SECONDS, until=as_of and as_of + "Z", writer=write))
    return base


def ttl_upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expiring table's storage form: the latest write per id with its expiry (write time + 1 h) and arrival columns."""
    base = _expiring_table(spark, data_dir, None)
    return tables.read_latest(spark, f"{base}/table", "id", ARRIVAL).select(*TTL_COLUMNS, *ARRIVAL)


def topic_to_ttl_table(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The expiring table as it stands at ``as_of`` (UTC): latest write per id, still unexpired."""
    base = _expiring_table(spark, data_dir, as_of)
    stored = tables.read_latest(spark, f"{base}/table", "id", ARRIVAL)
    return latest.live_at(stored, F.to_timestamp(F.lit(as_of + "Z"))).select(*TTL_COLUMNS)


def compact_expiring_table(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Remove superseded and expired writes from the expiring table's files; count per hour what went and what stays.

    The counts cover all writes, also those that an earlier compaction removed.
    """
    base, now = _expiring_table(spark, data_dir, as_of), F.to_timestamp(F.lit(as_of + "Z"))
    tables.compact(spark, f"{base}/table", "id", ARRIVAL, drop=F.col("expires_at") <= now)
    newest = latest.with_expiry(tables.read_latest(spark, f"{base}/newest", "id", ARRIVAL), "record_ts", TTL_SECONDS)
    last = newest.groupBy(F.window("record_ts", "1 hour").start.alias("hour")).agg(
        F.count_if(F.col("expires_at") <= now).alias("expired"), F.count_if(F.col("expires_at") > now).alias("live"))
    written = spark.read.parquet(f"{base}/writes").groupBy("hour").agg(F.sum("writes").alias("writes"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return written.join(last, "hour", "left").select(
        "hour", "writes", (F.col("writes") - count("expired") - count("live")).alias("superseded"), count("expired").alias("expired"),
        count("live").alias("live"))
