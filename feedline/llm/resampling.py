"""Draw the documents most like a target set: importance resampling on hashed word n-grams.

Features are all runs of one to three consecutive words, hashed into buckets by their CRC-32. A bucket's gain is the
logarithm of its smoothed share among the target texts over its share among all documents, and a document's weight is
the sum of the gains of its features. Gumbel noise, seeded by the document's id, turns the highest scores into a
draw without replacement in proportion to the weights.

The scores are ranked by parallel sorting by regular sampling. Every task sorts its own run and marks rows at regular
steps; the marked rows of all runs, put in order, give splitters; rows are exchanged by splitter, each segment is
sorted in a task of its own, and the counts of the segments before it make its places ranks over all rows. Segments
past the last row drawn are only counted.

Defined cases: null and empty texts have no features and weight 0; texts under ``least_words`` words are scored but never
drawn; rows that repeat an id are scored alike and each counts; a null id has noise of its own; an empty table gives an
empty result, and an empty target leaves only the smoothed document shares.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.scratch import Scratch
from feedline.llm.words import portions, text_bytes
from feedline.session import table_path

BUCKETS = 10_000
LONGEST_RUN = 3
LONG_WORD = 64
MOST_SAMPLES = 1 << 14  # marked rows over all runs, one more for each run
SEGMENT_ROWS = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Words are made of digits, letters and all characters beyond ASCII.
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True

_BYTE = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32)
_BYTE ^= _BYTE[0]  # CRC-32 is linear up to a constant: this is the effect of the byte alone


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _shift_tables(bits: int = 32) -> list[np.ndarray]:
    """How 2**j further bytes move a CRC-32, as four tables by the CRC's bytes, for every j below ``bits``."""
    one = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [_BYTE[one & 255] ^ (one >> 8)]
    for _ in range(bits - 1):
        tables.append(_apply(tables[-1], tables[-1]))
    return tables


_SHIFTS = _shift_tables()


def _moved(crc: np.ndarray, count: np.ndarray) -> np.ndarray:
    """CRC-32 sums moved past ``count`` further bytes: joined to the sum of these bytes by XOR, they give that of both."""
    crc = crc.copy()
    for j in range(int(count.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(count >> j & 1)
        crc[chosen] = _apply(_SHIFTS[j], crc[chosen])
    return crc


def _word_sums(data: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every word."""
    order = np.argsort(-lengths, kind="stable")
    longer = np.searchsorted(-lengths[order], -np.arange(min(LONG_WORD, int(lengths.max(initial=0)))), "left")
    crc, at = np.full(len(order), 0xFFFFFFFF, np.uint32), begin[order]
    for place, count in enumerate(longer):  # the words that have a byte at this place
        part = crc[:count]
        crc[:count] = _BYTE[(part ^ data[at[:count] + place]) & 255] ^ (part >> 8)
    sums = np.empty_like(crc)
    sums[order] = ~crc
    for i in np.flatnonzero(lengths > LONG_WORD):
        sums[i] = zlib.crc32(data[begin[i]:begin[i] + lengths[i]])
    return sums


def feature_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """For runs of one, two and three words the bucket of the run that starts at each word, -1 where the text ends first;
    and where each text's words start (one more entry: the end)."""
    data, starts = text_bytes(texts)
    data = _LOWER[data]
    inside = _WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    first[edges] = inside[edges]  # a word ends with its text
    begin = np.flatnonzero(first)
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:] | first[1:]
    lengths = np.flatnonzero(ends) - begin
    per_text = np.searchsorted(begin, starts)
    sums = _word_sums(data, begin, lengths)
    left = np.repeat(per_text[1:], np.diff(per_text)) - np.arange(len(begin))  # words from here to the text's end
    spaced = _moved(np.full(len(sums), zlib.crc32(b" "), np.uint32), lengths) ^ sums
    buckets, run = [], sums
    for size in range(1, LONGEST_RUN + 1):
        if size > 1:
            run = _moved(run[:-1], lengths[size - 1:] + 1) ^ spaced[size - 1:]
        bucket = np.full(len(begin), -1, np.int64)
        bucket[:len(run)] = np.where(left[:len(run)] >= size, (run % BUCKETS).astype(np.int64), -1)
        buckets.append(bucket)
    return buckets, per_text


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        totals = np.zeros(BUCKETS + 1, np.int64)
        for batch in portions(batches):
            for bucket in feature_buckets(batch.column(0))[0]:
                totals += np.bincount(bucket + 1, minlength=BUCKETS + 1)
        seen = np.flatnonzero(totals[1:])
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(totals[1:][seen])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.collect():  # one row per bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(all_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to its share in all documents."""
    n_all, n_target = int(all_counts.sum()) + BUCKETS, int(target_counts.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * n_all / ((s + 1) * n_target)))
                     for s, t in zip(all_counts.tolist(), target_counts.tolist())], np.int64)


def weighted(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""

    def weigh(batches):
        worth = np.append(gains, 0)  # the last entry is for no feature
        for batch in portions(batches):
            buckets, starts = feature_buckets(batch.column(1))
            total = np.concatenate([[0], np.cumsum(sum(worth[b] for b in buckets))])
            found = np.concatenate([[0], np.cumsum(sum((b >= 0).astype(np.int64) for b in buckets))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x.astype(np.int64)) for x in (
                    np.diff(starts), found[starts[1:]] - found[starts[:-1]], total[starts[1:]] - total[starts[:-1]]))],
                ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def ranked(scores: DataFrame, count: int, draw: int, scratch: Scratch, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``row`` and ``rank`` of the ``draw`` highest of ``count`` scores (row, doc_id, score), ties to the smaller doc_id."""
    spark = scores.sparkSession
    step = -(-count // MOST_SAMPLES) or 1
    best_first = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row")]

    def mark(batches):
        at = 0
        for batch in batches:
            yield batch.append_column("marked", pa.array((np.arange(at, at + len(batch)) + step // 2) % step == 0))
            at += len(batch)

    runs = scratch.land(scores.sortWithinPartitions(*best_first).mapInArrow(
        mark, "row long, doc_id long, score long, marked boolean"))
    samples = np.sort(-runs.filter("marked").select("score").toPandas()["score"].to_numpy(np.int64))
    splitters = np.unique(samples[::max(1, segment_rows // step)][1:])

    def deal(batches):
        for batch in batches:
            segment = np.searchsorted(splitters, -batch.column(2).to_numpy(zero_copy_only=False), "right")
            yield batch.append_column("segment", pa.array(segment, pa.int64()))

    dealt = runs.drop("marked").mapInArrow(deal, "row long, doc_id long, score long, segment long")
    sizes = dict(dealt.groupBy("segment").count().collect())  # one row per splitter
    before, offsets = 0, []
    for segment in sorted(sizes):
        if before < draw:
            offsets.append((segment, before))
        before += sizes[segment]
    offsets = spark.createDataFrame(offsets, "segment long, before long")
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*best_first))
    return (dealt.join(F.broadcast(offsets), "segment").select("row", (place + F.col("before")).alias("rank"))
            .filter(F.col("rank") <= draw))


def resampled(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """One row per document (doc_id, text): ``n_features``, ``weight``, ``score``, and for the ``percent`` drawn for their
    likeness to the target texts (text) their ``rank`` from 1; null for the others."""
    scratch = Scratch(documents.sparkSession, "resampling")
    gains = bucket_gains(feature_counts(documents), feature_counts(target))
    head = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(head, 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = scratch.land(weighted(documents, gains).select(
        F.monotonically_increasing_id().alias("row"), "*", (F.col("weight") + noise).alias("score")))
    fit = scored.filter(F.col("n_words") >= least_words).select("row", "doc_id", "score")
    count = fit.count()
    ranks = scratch.land(ranked(fit, count, percent * count // 100, scratch))
    return scored.join(ranks.hint("merge"), "row", "left").select(
        "doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5% of all documents drawn for their likeness to the benchmark texts, with every document's weight and score."""
    return resampled(spark.read.parquet(table_path(sf_dir, "documents")), spark.read.parquet(table_path(sf_dir, "benchmark")))
