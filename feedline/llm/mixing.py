"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash. A source whose target is ``r`` times its size takes each document
``floor(r)`` times, and once more if its hash lies below the source's threshold. The threshold comes
from a histogram: word totals by source and top hash bits show in which bucket the wanted total is
reached; only documents of that boundary bucket are summed again, by their next bits, until one
document is left in it. Each round shuffles at most 4096 sums per source and task, however large a
source is, and the final filter is one comparison per row.

Defined cases: null text counts no words; null is a source of its own, last in order; rows that repeat
a ``doc_id`` share its decision; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.scratch import Scratch, hash_bits, word_count
from feedline.session import table_path

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
HASH_BITS = 60
LEVEL_BITS = 12


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to rows (``source``, ``source_size``), one per source.

    Sources in code point order, null last, get the weights in turn. Together they get ``share`` of all
    words; none gets over ``most`` times its size, and what that leaves over goes to the others by weight.
    In order of size over weight the capped sources come first, so running sums find the one level at
    which the others' weights use up the rest. The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    rows = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
            .withColumn("most", F.col("source_size") * F.lit(most))
            .withColumn("full_at", F.col("most") / F.col("weight")))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    rows = rows.withColumn("level", (
        F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onward))
    level = F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True).over(everything)
    return rows.select("source", "source_size", F.least(
        "most", F.coalesce(F.col("weight") * level, F.col("most"))).alias("target"))


def thresholds(documents: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``repeats`` of every document and ``below``, the hash under
    which documents come once more. ``documents`` needs doc_id, source and text."""
    scratch = Scratch(documents.sparkSession, "mixing")
    sized = scratch.land(documents.select(
        "source", hash_bits(F.col("doc_id")).alias("h"), word_count(F.col("text")).alias("size")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    repeats = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    open_ = scratch.land(sources.withColumn("repeats", repeats).withColumn(
        "wanted", F.col("target") - F.col("repeats") * F.col("source_size")).withColumn("prefix", F.lit(0).cast("long")))
    found = []
    for left in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        # Sum the documents of each source's boundary bucket by their next bits.
        boundary = open_.select(F.col("source").alias("s"), "prefix")
        sums = (sized.join(boundary, F.col("source").eqNullSafe(F.col("s"))
                           & (F.shiftright("h", left + LEVEL_BITS) == F.col("prefix")))
                .groupBy("source", F.shiftright("h", left).alias("bucket"))
                .agg(F.sum("size").alias("words"), F.min("h").alias("low"), F.max("h").alias("high")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        crossing = (sums.withColumn("upto", upto).join(open_.withColumnRenamed("source", "s"),
                                                       F.col("source").eqNullSafe(F.col("s")))
                    .filter(F.col("upto") > F.col("wanted"))
                    .groupBy("source", "source_size", "target", "repeats")
                    .agg(F.min_by(F.struct("bucket", "words", "low", "high", (
                        F.col("wanted") - F.col("upto") + F.col("words")).alias("wanted")), "bucket").alias("at")))
        crossing = scratch.land(crossing.select("source", "source_size", "target", "repeats", "at.*"))
        alone = (F.col("low") == F.col("high")) | F.lit(left == 0)
        # One document left (or copies of one): it comes along if that brings the total nearer.
        found.append(crossing.filter(alone).select(
            "source", (F.col("low") + (2 * F.col("wanted") >= F.col("words")).cast("long")).alias("below")))
        open_ = crossing.filter(~alone).select(
            "source", "source_size", "target", "repeats", "wanted", F.col("bucket").alias("prefix"))
        if open_.isEmpty():
            break
    below = found[0]
    for more in found[1:]:
        below = below.union(more)
    below = below.withColumnRenamed("source", "s")
    # Where whole repeats already meet the target, as for a source without words, nothing comes once more.
    met = F.col("target") <= F.col("repeats") * F.col("source_size")
    result = scratch.land(
        sources.withColumn("repeats", repeats).join(below, F.col("source").eqNullSafe(F.col("s")), "left")
        .select("source", "source_size", "target", "repeats",
                F.when(met, F.lit(0)).otherwise(F.coalesce("below", F.lit(1 << HASH_BITS))).alias("below")))
    scratch.drop(sized)
    return result


def with_copies(documents: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``copies``, how often the mix takes each document, and its source's size and target."""
    limits = limits.withColumnRenamed("source", "s")
    copies = F.col("repeats") + (hash_bits(F.col("doc_id")) < F.col("below")).cast("long")
    return documents.join(limits, documents["source"].eqNullSafe(limits["s"])).withColumn("copies", copies).drop(
        "s", "repeats", "below")


def mix(documents: DataFrame, **how) -> DataFrame:
    """The mixed documents themselves, each as many times as the mix takes it, with their own columns."""
    own = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", "source")
    taken = with_copies(own, thresholds(documents, **how))
    return taken.filter("copies > 0").select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes, with sources weighted 3, 1, 2 in turn."""
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    taken = with_copies(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                        thresholds(documents))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
