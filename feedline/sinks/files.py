"""Files written under given names, from the tasks that hold their content."""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The task-side functions travel with the task by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _put(store: fs.FileSystem, path: str, content: bytes) -> bool:
    """Write a file unless one is there. It appears whole or not at all, so a task that is lost half way can run again."""
    if store.get_file_info(path).type != fs.FileType.NotFound:
        return False
    store.create_dir(posixpath.dirname(path), recursive=True)
    partial = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    with store.open_output_stream(partial) as out:
        out.write(content)
    store.move(partial, path)
    return True


def land_files(files: DataFrame, root: str) -> DataFrame:
    """Write each file (path, content) under ``root``, by its own path; existing files stay as they are.

    ``root`` is a folder that all executors share: ``file:`` on a shared mount, or a store that PyArrow reaches (``hdfs:``, ``s3:``,
    ``gs:``). Returns path and whether it was written now; nothing is written before an action reads the result.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(root if "://" in root or root.startswith("file:") else f"file://{root}")
        for batch in batches:
            written = [_put(store, posixpath.normpath(f"{base}/{posixpath.normpath('/' + path)}"), content or b"")
                       for path, content in zip(batch["path"], batch["content"])]
            yield pd.DataFrame({"path": batch["path"], "written": written})

    return files.select("path", F.col("content")).mapInPandas(write, "path string, written boolean")
