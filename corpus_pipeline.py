"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept and decides on all of them. Each result is written as
Parquet and read again, so a lost executor never repeats an earlier stage. All stages but the last return the columns of
their input; the last says where each piece of each document lies in the packed sequences.

When a stage begins, the tables that the one before made for itself are deleted: write a stage's result before you call
another stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import mixing, near_dedup, packing, quality_rules, radix_dedup
from feedline.llm.scratch import Scratch, gathered
from feedline.llm.tokens import vocabulary
from feedline.session import table_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_MADE: dict[str, list[Scratch]] = {}  # by application, what the last stage wrote for itself


def _stage(decide: Stage) -> Stage:
    @wraps(decide)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        application = spark.sparkContext.applicationId
        for made in _MADE.pop(application, []):
            made.close()
        with gathered() as _MADE[application]:
            return decide(spark, docs, sf_dir)

    return run_stage


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number of their own, ``_row``, written so that it stays the same: ids may be null or repeated."""
    return Scratch(docs.sparkSession, "numbered_rows").land(docs.withColumn("_row", F.monotonically_increasing_id()))


def _by_row(rows: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` is their number."""
    return rows.withColumn("doc_id", F.col("_row")).drop("_row")


def _first_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The row with the smallest id (null last) of each group; ``groups`` has _row and group for every row."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = (groups.join(rows.select("_row", "doc_id").hint("merge"), "_row")
             .groupBy("group").agg(F.min_by("_row", order).alias("_row")))
    return rows.join(first.select("_row").hint("merge"), "_row", "left_semi")


@_stage
def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    rows = _numbered(docs)
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "quality")
    labels = labels.join(rows.select("doc_id", "_row"), "doc_id").select(F.col("_row").alias("doc_id"), "quality")
    rejected = quality_rules.judged(_by_row(rows), labels).filter("not kept").select(F.col("doc_id").alias("_row"))
    return rows.join(rejected.hint("merge"), "_row", "left_anti").select(docs.columns)


@_stage
def exact_copies_dropped(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id; of rows that repeat it, one."""
    rows = _numbered(docs)
    groups = radix_dedup.exact_duplicates(_by_row(rows)).select(F.col("doc_id").alias("_row"), F.col("keep_id").alias("group"))
    return _first_of_each(rows, groups).select(docs.columns)


@_stage
def near_copies_dropped(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by near equal texts, keep the one with the smallest id; of rows that repeat it, one."""
    rows = _numbered(docs)
    groups = near_dedup.near_duplicates(_by_row(rows)).select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group"))
    return _first_of_each(rows, groups).select(docs.columns)


@_stage
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources come to their target weights."""
    return mixing.mix(docs)


@_stage
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 4096 ids."""
    return packing.pack(packing.token_pieces(docs, vocabulary("word_bpe_49k.json"), end_id=1))


STAGES = [
    ("quality rules", good_quality),
    ("exact dedup", exact_copies_dropped),
    ("near dedup", near_copies_dropped),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's rows."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        before, docs = docs, scratch.land(stage(spark, docs, sf_dir))
        if number:
            scratch.drop(before)
    return docs
