"""Session helpers: a tuned local session for command-line use and the shared work folder.

Jobs that land tables, keep stream checkpoints or cut lineage write under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be on a
shared file system (HDFS, object store, NFS) so that any executor, and a restarted
driver, can read it. Only a local-mode session with no such setting gets a
private temporary folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline import __version__

_LOCAL_FALLBACK: dict[str, str] = {}
_SHIPPED: set[str] = set()


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app: str = "feedline") -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UTC, no UI.

    Pass ``master=None`` under ``spark-submit`` to keep the cluster's master, and
    ``shuffle_partitions=None`` to keep the cluster's default (AQE coalesces).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a private
    temporary folder is made once per process and registered as the checkpoint
    folder. A cluster session without the setting is an error: a machine-local
    folder would vanish with the executor that wrote it.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder (HDFS, object store) "
            "so that landed tables, checkpoints and stream state survive executor loss")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="feedline-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, whether or not their machines have a copy. Call it before functions of the
    package are given to ``mapInArrow`` and the like."""
    context, package = spark.sparkContext, Path(__file__).parent
    if context.applicationId in _SHIPPED or not package.is_dir():  # not a folder: it came in an archive itself
        return
    archive = f"{tempfile.mkdtemp(prefix='feedline-')}/feedline.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/feedline/{job}/{uuid.uuid4().hex}"


def source_dir(spark: SparkSession, job: str, source: str, *settings: str) -> str:
    """The folder that ``job`` keeps between calls for one source and the same settings, whatever the source holds."""
    name = hashlib.sha256(repr([__version__, source, *settings]).encode()).hexdigest()[:32]
    return f"{shared_dir(spark)}/feedline/{job}/{name}"


def fingerprint(spark: SparkSession, *sources: str) -> str:
    """A name for what the sources hold now, from path, size and time of all their files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(sources))
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr([*map(str, state)]).encode()).hexdigest()[:32]


def job_dir(spark: SparkSession, job: str, source: str, *settings: str) -> str:
    """The folder in which a streaming ``job`` keeps its checkpoint and output for an append-only source.

    Files may be added to the source: the folder stays, so that the next call reads only these and goes on with its saved state.
    When a file that was there has changed or is gone, what was read from it can't be taken back, and the job starts afresh
    in a folder of its own. One call of a job runs at a time.
    """
    root = source_dir(spark, job, source, *settings)
    state = ["path", "length", "modificationTime"]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source).select(*state)
    known, start = read_or_none(spark, f"{root}/sources"), 0
    if known is not None:
        start = known.agg(F.max("start")).first()[0]
        known = known.filter(F.col("start") == start)
        if not known.join(files, state, "left_anti").isEmpty():
            known, start = None, start + 1
    added = files if known is None else files.join(known, state, "left_anti")
    if not added.isEmpty():
        added.withColumn("start", F.lit(start)).write.mode("append").parquet(f"{root}/sources")
    return f"{root}/{start}"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"
