"""Keyed tables: the latest write per key, kept as a compacted base and the batches since.

Each micro-batch (or a batch run, as batch 0) first reduces its rows to one per key and then overwrites its own
``batch_id=N`` partition, so replaying a batch rewrites the same files and changes nothing. Compaction merges the
batches into the base, which is split into buckets by key: only buckets that the batches touch are written anew, as a new
version, and a list of the versions that are current then replaces the last one. Readers take the base that
the newest list names and the batches after it, so reading costs the same however many batches there were, and
readers that began before a compaction go on with the files they know. Files of former versions stay; let the store's
lifecycle rules remove them.

Of two writes of a key the one later by the arrival columns wins, whichever was stored first.

A real key-value or wide-column store plugs in through ``writer``: any callable ``(DataFrame, batch_id) -> None``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators.latest import latest_per_key
from feedline.schemas import KEYED_TABLE_COLUMNS
from feedline.session import read_or_none

BatchWriter = Callable[[DataFrame, int], None]

BUCKETS = 32
COMPACT_EVERY = 16
_LISTS, _VERSIONS = "_base/lists", "_base/versions"  # Spark leaves folders with an underscore out when it reads the batches


def write_batch(rows: DataFrame, path: str, batch_id: int, key: str, order: list[str], arrivals: str | None = None) -> None:
    """Reduce ``rows`` to the latest per key and overwrite partition ``batch_id`` of the table at ``path``.

    With ``arrivals``, the keyed table there gets the key and ``order`` columns of the same rows.
    """
    last = latest_per_key(rows, key, order)
    if arrivals is None:
        last.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        return
    last.persist()
    try:
        last.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        last.select(key, *order).write.mode("overwrite").parquet(f"{arrivals}/batch_id={batch_id}")
    finally:
        last.unpersist()


def parquet_writer(path: str, key: str, order: list[str], compact_every: int = COMPACT_EVERY, arrivals: str | None = None) -> BatchWriter:
    """A ``foreachBatch`` writer that upserts each batch into the keyed table at ``path`` and compacts it now and then.

    ``arrivals`` as for ``write_batch``.
    """
    def write(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, path, batch_id, key, order, arrivals)
        if batch_id % compact_every == compact_every - 1:
            for table in (path, arrivals):
                if table is not None:
                    compact(rows.sparkSession, table, key, order)
    return write


def _batches(spark: SparkSession, path: str) -> list[int]:
    """The batches stored at ``path``, by the names of their folders."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in store.listStatus(folder)] if store.exists(folder) else []
    return sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The newest batch stored at ``path``."""
    return max(_batches(spark, path), default=None)


def _current(spark: SparkSession, path: str) -> tuple[int, dict[int, int], DataFrame | None, DataFrame | None, bool]:
    """Number of the newest list, the version of each bucket in it, the base's rows, and the rows of the batches since.

    Last, whether a key can have several rows in these. The base has one row per key, and so has every batch.
    """
    lists, number, versions, through = read_or_none(spark, f"{path}/{_LISTS}"), 0, {}, None
    if lists is not None:
        number = lists.agg(F.max("number")).first()[0]
        rows = lists.filter(F.col("number") == number).collect()  # one row per bucket
        through, versions = rows[0]["through"], {r["bucket"]: r["version"] for r in rows if r["version"] is not None}
    folders = [f"{path}/{_VERSIONS}/version={v}/bucket={b}" for b, v in versions.items()]
    base = spark.read.parquet(*folders) if folders else None
    since = [f"{path}/batch_id={b}" for b in _batches(spark, path) if through is None or b > through]
    return number, versions, base, spark.read.parquet(*since) if since else None, len(since) + (base is not None) > 1


def read_latest(spark: SparkSession, path: str, key: str, order: list[str]) -> DataFrame:
    """The table's current rows: the latest per key over the base and the batches since."""
    _, _, base, since, repeated = _current(spark, path)
    if since is None and base is None:  # all rows were dropped by compaction, or none was ever written
        return spark.read.parquet(path).drop("batch_id").limit(0)
    rows = base if since is None else since if base is None else base.unionByName(since)
    return latest_per_key(rows, key, order) if repeated else rows


def compact(spark: SparkSession, path: str, key: str, order: list[str], drop: Column | None = None) -> int:
    """Merge the batches into the base, without the rows that ``drop`` marks; return how many buckets were written.

    Where there are neither batches since the last compaction nor rows to drop, nothing is written.
    """
    number, versions, base, since, repeated = _current(spark, path)
    if base is None and since is None:
        return 0
    drop = F.lit(False) if drop is None else F.coalesce(drop, F.lit(False))
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    # Without a base there are no other buckets to keep, so the batches need not be read to find theirs.
    stale = [rows.select(bucket.alias("bucket")) for rows in (since, base.filter(drop)) if rows is not None] if base is not None else []
    touched = sorted({r[0] for rows in stale for r in rows.distinct().collect()})  # BUCKETS at most
    if not touched and since is None:
        return 0
    merged = [spark.read.parquet(*(f"{path}/{_VERSIONS}/version={versions[b]}/bucket={b}" for b in touched if b in versions))] if (
        set(touched) & set(versions)) else []
    merged += [since] if since is not None else []
    if merged:
        rows = merged[0] if len(merged) == 1 else merged[0].unionByName(merged[1])
        rows = (latest_per_key(rows, key, order) if repeated else rows).filter(~drop).withColumn("bucket", bucket)
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/{_VERSIONS}/version={number + 1}")
    written = read_or_none(spark, f"{path}/{_VERSIONS}/version={number + 1}")
    filled = {r[0] for r in written.select("bucket").distinct().collect()} if written is not None and "bucket" in written.columns else set()
    versions = {b: v for b, v in versions.items() if b not in touched} | {b: number + 1 for b in filled}
    listed = [(number + 1, last_batch(spark, path), b, versions.get(b)) for b in range(BUCKETS)]
    (spark.createDataFrame(listed, "number long, through long, bucket int, version long").coalesce(1)
     .write.mode("append").parquet(f"{path}/{_LISTS}"))  # one file appears whole or not at all
    return len({*touched, *filled})


def create_keyed_table(spark: SparkSession, namespace: str, table: str, location: str) -> DataFrame:
    """Declare the namespace and the typed keyed table when absent; never replace them.

    Returns the declared columns in order with their type and whether they form
    the key. The key is recorded as a table property; uniqueness is kept by the
    upsert writer.
    """
    key = [name for name, _, is_key in KEYED_TABLE_COLUMNS if is_key]
    columns = ", ".join(f"`{name}` {kind}" for name, kind, _ in KEYED_TABLE_COLUMNS)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{table}` ({columns}) USING parquet "
        f"LOCATION '{location}' TBLPROPERTIES ('primary_key' = '{','.join(key)}')")
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES `{namespace}`.`{table}`").collect()}
    keys = set((props.get("primary_key") or "").split(","))
    cols = spark.catalog.listColumns(table, namespace)
    rows = [(i + 1, c.name, c.dataType.upper(), c.name in keys) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position INT, column_name STRING, data_type STRING, is_key BOOLEAN")


def publish(spark: SparkSession, namespace: str, table: str, rows: DataFrame, folder: str, state: str) -> None:
    """Let the declared table hold ``rows``, written to a new folder under ``folder``; readers of the old files go on.

    ``state`` names what the rows were made from. Where the table has that state already, nothing is written.
    """
    name = f"`{namespace}`.`{table}`"
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if properties.get("filled_from") != state:
        location = f"{folder}/{uuid.uuid4().hex}"
        rows.select(*[column for column, _, _ in KEYED_TABLE_COLUMNS]).write.parquet(location)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('filled_from' = '{state}')")
        spark.catalog.refreshTable(name)


def land(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
