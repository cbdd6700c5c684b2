"""Downloaded files held as rows (``path, modificationTime, length, content``), like Spark's binaryFile source.

Zip and gzip files do not split, so parallelism is one task per file. The
expansion runs in ``mapInPandas`` with the standard library codecs: each task
opens one archive and yields its lines in bounded batches, so no member is held
as a Python list of all its lines and nothing passes through the driver. Plain
text files are split into lines with built-in SQL functions.
"""

from __future__ import annotations

import gzip
import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.schemas import FILES

LINES = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

FILE_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The task-side functions travel with the task by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_LINES = 20_000
# Members under this folder of an archive are Latin-1 text; every other member is UTF-8.
LATIN1_PREFIXES = ("ml-1m/",)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a file listing with content, in its declared schema."""
    return spark.read.schema(FILES).parquet(path)


def _stream_lines(binary, encoding: str) -> Iterator[str]:
    """Lines of a binary stream without their ending (``\\n`` or ``\\r\\n``); a last line without ending counts."""
    for raw in io.TextIOWrapper(binary, encoding=encoding, newline="\n"):
        if raw.endswith("\r\n"):
            yield raw[:-2]
        elif raw.endswith("\n"):
            yield raw[:-1]
        else:
            yield raw


class _Columns:
    """Column buffers flushed as a pandas batch every ``BATCH_LINES`` rows."""

    def __init__(self, names: list[str]):
        self.cols = {n: [] for n in names}

    def add(self, *values) -> pd.DataFrame | None:
        for col, v in zip(self.cols.values(), values):
            col.append(v)
        return self.flush() if len(next(iter(self.cols.values()))) >= BATCH_LINES else None

    def flush(self) -> pd.DataFrame:
        out = pd.DataFrame(self.cols)
        for v in self.cols.values():
            v.clear()
        return out

    def __len__(self) -> int:
        return len(next(iter(self.cols.values())))


def _zip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buf = _Columns(["archive", "member", "line_no", "line"])
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for info in archive.infolist():
                    if info.is_dir() or info.file_size == 0:
                        continue
                    encoding = "latin-1" if info.filename.startswith(LATIN1_PREFIXES) else "utf-8"
                    with archive.open(info) as member:
                        for no, line in enumerate(_stream_lines(member, encoding), start=1):
                            full = buf.add(path, info.filename, no, line)
                            if full is not None:
                                yield full
    if len(buf):
        yield buf.flush()


def _by_file(files: DataFrame) -> DataFrame:
    """Deal files to as many tasks as shuffles have. A given count stays; without one, adaptive execution would merge
    compressed files, small as they are, into a single task."""
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "path")


def zip_lines(files: DataFrame) -> DataFrame:
    """Every line of every file member of the ``.zip`` rows: archive, member, line_no (from 1), line.

    Directory entries and empty members give no rows. Archives are spread over
    tasks by path before expansion.
    """
    zips = files.filter(F.col("path").endswith(".zip")).select("path", "content")
    return _by_file(zips).mapInPandas(_zip_batches, LINES)


def _gzip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buf = _Columns(["path", "line_no", "line"])
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
                for no, line in enumerate(_stream_lines(stream, "utf-8"), start=1):
                    full = buf.add(path, no, line)
                    if full is not None:
                        yield full
    if len(buf):
        yield buf.flush()


def gzip_lines(files: DataFrame) -> DataFrame:
    """Every line of the gzip files among ``files``: path, line_no (from 1), line, decompressed as a stream."""
    return _by_file(files.select("path", "content")).mapInPandas(_gzip_batches, FILE_LINES)


def text_lines(files: DataFrame) -> DataFrame:
    """Lines of plain UTF-8 text files: path, line_no (from 1), line without ``\\n`` or ``\\r\\n``.

    A final ending does not start another line.
    """
    text = F.regexp_replace(F.col("content").cast("string"), r"\n\z", "")
    exploded = files.select("path", F.posexplode(F.split(text, "\n")).alias("pos", "raw"))
    return exploded.select(
        "path", (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("raw", r"\r\z", "").alias("line"))


def non_blank(lines: DataFrame) -> DataFrame:
    """Lines holding something other than blanks."""
    return lines.filter(F.trim(F.col("line")) != "")
