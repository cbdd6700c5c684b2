"""Tables that a job writes for itself in the shared work folder, and small column helpers.

Writing a step's result as Parquet cuts its lineage: a lost executor rereads files instead of
recomputing all earlier steps, and Spark plans the next join from real sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.words import WORD
from feedline.session import run_dir, ship_package


_GATHERED: list[list[Scratch]] = []
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """The tables of one run of one job. What is not dropped earlier goes when the driver's JVM ends."""

    def __init__(self, spark: SparkSession, job: str):
        ship_package(spark)
        self._spark = spark
        self._root = run_dir(spark, job)
        self._made = 0
        self._tables: dict[int, tuple[DataFrame, str]] = {}
        self._fs, root = self._resolve(self._root)
        self._fs.deleteOnExit(root)
        for made in _GATHERED:
            made.append(self)

    def _resolve(self, path: str):
        path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path

    def folder(self) -> str:
        """The name of a new folder, for files that the caller writes."""
        self._made += 1
        return f"{self._root}/{self._made}"

    def land(self, df: DataFrame, **options) -> DataFrame:
        """Write ``df`` now and return it as read from its files. What was shuffled for it is deleted at once. ``options`` are those
        of the writer."""
        path, before = self.folder(), self._spark.conf.get(_CLEANUP)
        self._spark.conf.set(_CLEANUP, "true")
        try:
            df.write.options(**options).parquet(path)
        finally:
            self._spark.conf.set(_CLEANUP, before)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._tables[id(table)] = (table, path)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote and nothing reads any more."""
        for table in tables:
            _, path = self._tables.pop(id(table))
            self._fs.delete(self._resolve(path)[1], True)


    def close(self) -> None:
        """Delete everything that this object wrote."""
        self._tables.clear()
        self._fs.delete(self._resolve(self._root)[1], True)


@contextmanager
def gathered() -> Iterator[list[Scratch]]:
    """Collects what is made inside, so that the caller can close it once nothing reads its tables any more."""
    made: list[Scratch] = []
    _GATHERED.append(made)
    try:
        yield made
    finally:
        _GATHERED.remove(made)


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_bits(*columns: Column, salt: int = 0) -> Column:
    """60 hash bits of the columns as a non-negative long, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(salt)), 4)
