"""Find stretches of text that repeat the same words over and over, and collapse each to its first period.

A run is a stretch of words with smallest period q (words q apart are equal), at least ``LEAST_PERIODS`` periods and
``LEAST_WORDS`` words long, that cannot be extended. Periods are searched by octave. For the periods from m to 2m - 1, a text is
dealt into tiles that overlap by half, with a boundary in the middle of each, every 2m words. Every run has such boundaries,
and at each of them m words or more match those one period on, after the boundary or before it. So a tile compares hashes of
m words at its boundary alone, and only where these are equal it measures how far the match goes to both sides, up to its
edges (the values of the boundary's Z-functions). Fragments are then shuffled by document and period and stitched into
whole runs. Multiples of a smaller period that holds throughout are left out in the tile already.

Work grows with n log n for a text of n words, and only fragments are shuffled, and the texts that have any.

Defined cases: null and blank texts have no words and no runs; rows that repeat an id are searched each by itself;
an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.scratch import Scratch
from feedline.llm.words import mix64, portions, word_hashes

LEAST_PERIODS = 4
LEAST_WORDS = 6
PAIRS = 1 << 20  # comparisons held at a time

_FRAGMENT = pa.struct([("period", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


def _extent(words: np.ndarray, at: np.ndarray, period: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """How many words before and after each place equal those one period on, ``reach`` at most."""
    before, after = np.empty(len(at), np.int64), np.empty(len(at), np.int64)
    step = max(1, PAIRS // reach)
    for k in range(0, len(at), step):
        b, q = at[k:k + step, None], period[k:k + step, None]
        for out, places in ((after, b + np.arange(reach)), (before, b - 1 - np.arange(reach))):
            places = np.clip(places, 0, len(words) - 1)  # both ends are separators, which equal nothing
            other = words[places] != words[np.minimum(places + q, len(words) - 1)]
            out[k:k + step] = np.where(other.any(axis=1), other.argmax(axis=1), reach)
    return before, after


def fragments(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, period, first word and end of the stretches whose words equal those one period on, cut at tile edges.

    Takes the word hashes of many texts end to end, and where each text starts.
    """
    counts = np.diff(starts)
    longest_first = np.argsort(-counts, kind="stable")  # texts too short for an octave then lie behind all others
    sizes = counts[longest_first]
    begin = 1 + np.cumsum(sizes + 1) - (sizes + 1)
    words = mix64(np.arange(len(hashes) + len(counts) + 1, dtype=np.uint64) + np.uint64(1 << 62))  # separators, all different
    place = np.repeat(begin - starts[longest_first], sizes)
    source = np.concatenate([np.arange(starts[t], starts[t + 1]) for t in longest_first]) if len(hashes) else np.zeros(0, np.int64)
    words[place + source] = hashes[source]
    known = np.zeros(len(words), np.int64)  # the period last found at a boundary
    out, m, ahead, half = [], 1, words, words
    while True:
        active = int((sizes >= max(LEAST_WORDS, LEAST_PERIODS * m)).sum())
        if not active:
            break
        if m > 1:  # hashes of the next m words, from those of m / 2
            half, ahead = ahead, ahead.copy()
            ahead[:-m // 2] = mix64(half[:-m // 2] * np.uint64(0x9E3779B97F4A7C15) + half[m // 2:])
        tiles = -(-sizes[:active] // (2 * m))
        text = np.repeat(np.arange(active), tiles)
        boundary = begin[text] + 2 * m * (np.arange(len(text)) - np.repeat(np.cumsum(tiles) - tiles, tiles))
        periods = np.arange(m, 2 * m)
        step = max(1, PAIRS // m)
        for k in range(0, len(boundary), step):
            b = boundary[k:k + step, None]
            last = len(words) - 1
            alike = ahead[np.minimum(b + periods, last)] == ahead[b]
            back = np.maximum(b - m, 0)
            alike |= (ahead[np.minimum(back + periods, last)] == ahead[back]) & (b > begin[text[k:k + step], None])
            row, column = np.nonzero(alike)
            at, q, of = boundary[k:k + step][row], periods[column], text[k:k + step][row]
            d = known[at]
            multiple = (d > 0) & (q % np.maximum(d, 1) == 0)
            if multiple.any():  # whether the smaller period holds for all of this one: blocks of m / 2 words cover it
                a, p, r = at[multiple], d[multiple], q[multiple]
                same = np.ones(len(a), bool)
                for block in range(4):
                    i = a + np.minimum(block * (m // 2), r - p - m // 2)
                    same &= half[i] == half[i + p]
                multiple[multiple] = same
            at, q, of = at[~multiple], q[~multiple], of[~multiple]
            known[at] = q
            before, after = _extent(words, at, q, 2 * m)
            inner = (before < 2 * m) & (after < 2 * m)
            keep = ~inner | (before + after >= np.maximum(LEAST_WORDS - q, (LEAST_PERIODS - 1) * q))
            first = at - before - begin[of]
            out.append(np.stack([longest_first[of], q, first, first + before + after])[:, keep])
        m *= 2
    found = np.concatenate(out, axis=1) if out else np.zeros((4, 0), np.int64)
    return tuple(found[:, np.argsort(found[0], kind="stable")])


def _searched(documents: DataFrame) -> DataFrame:
    """Every document with its words joined by single spaces, their number, and its fragments."""

    def solve(batches):
        for batch in portions(batches):
            hashes, starts = word_hashes(batch.column(1), lower=False)
            text, *fields = fragments(hashes, starts)
            offsets = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
            rows = pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(_FRAGMENT))
            joined = [b" ".join((t.as_buffer().to_pybytes() if t.is_valid else b"").split()) for t in batch.column(1).cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(starts), pa.int64()), pa.array(joined, pa.binary()).view(pa.string()),
                 pa.ListArray.from_arrays(offsets, rows)], ["doc_id", "n_words", "text", "fragments"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        solve, "doc_id long, n_words long, text string, fragments array<struct<period: long, first: long, last: long>>")


def _stitched(pieces: DataFrame) -> DataFrame:
    """Whole runs (row, start, length, period) from fragments (row, period, first, last)."""
    order = Window.partitionBy("row", "period").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = pieces.withColumn("opens", (reach.isNull() | (F.col("first") > reach)).cast("int"))
    stretch = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    runs = opened.withColumn("stretch", stretch).groupBy("row", "period", "stretch").agg(
        F.min("first").alias("start"), (F.max("last") - F.min("first") + F.col("period")).alias("length"))
    runs = runs.filter(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    return runs.groupBy("row", "start", "length").agg(F.min("period").alias("period"))


def _without_repeats(batches):
    """Drop the words of each run after its first period."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs").to_pylist()):
            words = text.split(b" ")
            gone = np.zeros(len(words) + 1, np.int64)
            for run in runs:
                gone[run["start"] + run["period"]] += 1
                gone[run["start"] + run["length"]] -= 1
            texts.append(b" ".join(words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)))
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()).view(pa.string()))


def collapsed(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): ``n_words``, its ``runs`` in order of start and period, each with start (word
    number), length and period in words, and the ``text`` left without their repeats, its words joined by single spaces."""
    scratch = Scratch(documents.sparkSession, "periodic_runs")
    texts = scratch.land(_searched(documents).withColumn("row", F.monotonically_increasing_id()))
    runs = _stitched(texts.select("row", F.inline("fragments")))
    runs = runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    runs = scratch.land(runs.withColumn("runs", F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"]))))
    texts, some = texts.select("row", "doc_id", "n_words", "text", (F.size("fragments") > 0).alias("some")), F.col("some")
    kind = "array<struct<start: long, length: long, period: long>>"
    none = F.array().cast(kind).alias("runs")
    repeating = texts.filter(some).join(runs.hint("merge"), "row", "left").select(
        "doc_id", "n_words", F.coalesce("runs", F.array().cast(kind)).alias("runs"), "text")
    return texts.filter(~some).select("doc_id", "n_words", none, "text").union(
        repeating.mapInArrow(_without_repeats, repeating.schema))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document how many runs it has, the one with most repeats, and hashes of all runs and of the collapsed text."""
    rows = collapsed(documents)
    # Quotients of numbers under 2**26 are equal as doubles only if they are equal.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return rows.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"), F.expr("(1000 * most.length) div (-most.period)").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
