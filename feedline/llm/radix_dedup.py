"""Exact duplicates by distributed MSD radix partitioning of whole normalised texts.

Every round splits the open groups by their next bytes (a digit). A group of one document is done;
so are documents whose text ends inside the digit: what is left in their group has equal bytes from first
to last. No digest decides equality. Digits grow sixteenfold, from 64 bytes, so a text of length n is
compared in about log16(n / 64) rounds, and only rows that still share all earlier bytes take
part in the next one. Group sizes are counted before rows are joined to them, so a group that holds a third
of all rows is pre-aggregated, and its join can be split over many tasks.

Defined cases: null text counts as empty, and all empty texts are equal; rows that repeat a ``doc_id`` are
compared by their texts like all others and marked kept where that id is the group's smallest; an empty
table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.scratch import Scratch
from feedline.session import table_path

FIRST_DIGIT = 64
GROWTH = 16
SPACES = r"[\x20\x09-\x0D]+"


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): ``keep_id`` (smallest id with an equal text), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text."""
    scratch = Scratch(documents.sparkSession, "radix_dedup")
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    rows = documents.select("doc_id", text.alias("text")).select(
        "doc_id", F.lit(0).cast("long").alias("part"), F.sha2(F.col("text"), 256).alias("text_sha256"),
        F.col("text").cast("binary").alias("rest"))
    open_, done, width = rows, [], FIRST_DIGIT
    while True:
        digit = F.substring("rest", 1, width)
        sizes = (open_.select("part", digit.alias("digit"), "doc_id").groupBy("part", "digit")
                 .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                 .filter("group_size > 1"))
        sizes = scratch.land(sizes.withColumn("next_part", F.monotonically_increasing_id()))
        ended = F.length("digit") < width
        # A group that ended, or never had company, needs no further bytes.
        more = F.col("group_size").isNotNull() & ~ended
        split = scratch.land(
            open_.withColumn("digit", digit).withColumn("rest", F.substring("rest", width + 1, 2**31 - 1))
            .join(sizes.hint("merge"), ["part", "digit"], "left")  # the same plan at every size
            .select("doc_id", "text_sha256", F.col("next_part").alias("part"), more.alias("more"),
                    F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.when(more, F.col("rest")).alias("rest")))
        done.append(split.filter(~F.col("more")).select("doc_id", "keep_id", "group_size", "text_sha256"))
        scratch.drop(sizes)
        open_, width = split.filter("more").select("doc_id", "part", "text_sha256", "rest"), width * GROWTH
        if open_.isEmpty():
            break
    return reduce(DataFrame.union, done).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, over all documents."""
    return exact_duplicates(spark.read.parquet(table_path(sf_dir, "documents")))
