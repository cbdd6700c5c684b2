"""Tables made from files, each read once.

A landed table is a folder with ``data``, the rows, under the run that wrote them, and ``files``, a new version of the
list of files that make up the table after every change: path, size, time and run. Readers take the rows of the
latest list only. So a run that fails half way is invisible and is redone, a changed file replaces its rows, a file taken away
takes its rows with it, and readers of the version before are not disturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.session import read_or_none

STATE = ["path", "length", "modificationTime"]


def _latest(versions: DataFrame) -> tuple[int, DataFrame]:
    latest = versions.agg(F.max("version")).first()[0]
    return latest, versions.filter(F.col("version") == latest).drop("version")


def refresh(files: DataFrame, table: str, parse: Callable[[DataFrame], DataFrame], file_column: str = "path",
            partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Bring the table in folder ``table`` up to date with ``files`` (path, length, modificationTime and what ``parse``
    reads) and return its rows.

    ``parse`` is given the files that are new or have another size or time than when they were landed; the others are not
    read. Its rows name their file in ``file_column``. One refresh of a table runs at a time.
    """
    spark = files.sparkSession
    same = lambda a, b: [a[c].eqNullSafe(b[c]) for c in STATE]  # a file may lack its time
    versions, version, kept, new = read_or_none(spark, f"{table}/files"), 0, None, files
    if versions is not None:
        version, landed = _latest(versions)
        new = files.join(landed, same(files, landed), "left_anti")
        kept = landed.join(files, same(landed, files), "left_semi")
        if new.select("path").isEmpty() and kept.count() == landed.count():
            new = None
    if new is not None:
        run = uuid.uuid4().hex
        (parse(new).withColumn("run", F.lit(run)).write.mode("append").partitionBy(*partition_by, "run").parquet(f"{table}/data"))
        listed = new.select(*STATE, F.lit(run).alias("run"))
        listed = listed if kept is None else listed.unionByName(kept)
        listed.coalesce(1).write.parquet(f"{table}/files/version={version + 1}")  # one file appears whole or not at all
    rows = parse(files.limit(0))  # for its columns
    landed = _latest(spark.read.parquet(f"{table}/files"))[1].select(F.col("path").alias(file_column), "run").distinct()
    data = spark.read.schema(rows.withColumn("run", F.lit("")).schema).parquet(f"{table}/data")
    return data.join(landed, [file_column, "run"], "left_semi").select(*rows.columns)
