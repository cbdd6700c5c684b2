"""Remove long passages that occur earlier in the corpus, by comparing hashes of strings in steps from coarse to fine.

All suffixes of all texts are too many to sort at once, so none is but where strings stay open to the end. Of every 100-byte string, its sample is the leftmost of its
28-byte strings with the smallest hash; equal strings have equal samples at equal places. Neighbouring strings with the
same sample form a run, so a few runs stand for hundreds of suffixes:

1. Samples are counted. A run whose sample occurs once holds no repeat.
2. Of runs with equal bytes, the first (by document and place) is the original; the strings of the others are all repeats.
3. Originals whose sample also stands in other bytes may share some strings with them. They are cut into blocks of 8
   strings at fixed distances from the sample, and steps 1 and 2 are taken again with what all strings of a block have in common.
4. Only the suffixes of blocks that are still open are ordered one by one, as tuples (string, document, place).

Each step leaves less for the next. Spark's external sort-merge shuffles carry the tuples and spill to disk, so no
shard has to fit into memory. Samples, runs and strings are reduced before they are shuffled, so a passage
in a third of all documents is one row per task; what goes back to a document are its own runs and first places.

Defined cases: null text is empty; matches never cross documents, but a document can repeat itself; repeated rows of a document
count as the same places; an empty table gives an empty result. Other texts under one id are not told apart: runs that do not
fit a text are left out there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.scratch import Scratch
from feedline.llm.words import mix64, portions, text_bytes
from feedline.session import table_path

LENGTH = 100
SAMPLE = 28

BLOCK = 8
PORTION = 1 << 17  # bytes of text at a time, so that NumPy's arrays stay in the processor's cache

# The ``lead`` of a listed run: one of its document's; or an original without open strings. Originals with
# open strings have 0 or more there, the distance from the first string to the sample.
PLAIN, SETTLED = -2, -1
_FOUND = "sample long, whole long, doc_id long, first int, n int, lead int"


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` bytes, from hashes of runs of 1, 2, 4, ... bytes."""
    power, run, size = 0x9E3779B97F4A7C15, data.astype(np.uint64) + np.uint64(1), 1
    out, taken, shift = None, 0, 1
    while size <= length:
        if length & size:
            part = run[taken:]
            out = part if out is None else out[:len(part)] + part * np.uint64(shift)
            taken, shift = taken + size, shift * power % 2**64
        run, power, size = run[:-size] + run[size:] * np.uint64(power), power * power % 2**64, 2 * size
    return out[:len(data) - length + 1]


def places_of_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of every ``width`` neighbours is, the leftmost of equal ones."""
    places, size = np.arange(len(values), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        right = values[step:] < values[:-step]
        places = np.where(right, places[step:], places[:-step])
        values = np.minimum(values[step:], values[:-step])
        size += step
    return places


def _whole(strings: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Names of all bytes of runs. The first and the last string overlap, so together they are all bytes."""
    return mix64(strings[first] + mix64(strings[first + n - 1] + n.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15))


def _runs(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Per run of strings with the same sample: the names of the sample and of all bytes, text, first place, size and lead."""
    data, starts = text_bytes(texts)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 6
    text_of = np.repeat(np.arange(len(texts)), np.diff(starts))[:len(data) - length + 1]
    at = np.flatnonzero(np.arange(len(text_of)) + length <= starts[text_of + 1])  # strings inside one text
    samples, strings = mix64(rolling_hashes(data, SAMPLE)), rolling_hashes(data, length)
    sampled = places_of_minimum(samples, length - SAMPLE + 1)[at]
    begin = np.flatnonzero(np.diff(sampled, prepend=-1))
    first, n, sampled = at[begin], np.diff(np.append(begin, len(at))), sampled[begin]
    text = text_of[first]
    return samples[sampled].view(np.int64), _whole(strings, first, n).view(np.int64), text, first - starts[text], n, sampled - first


def _found(doc_ids: pa.Array, sample, whole, text, first, n, lead) -> pa.RecordBatch:
    first, n, lead = (pa.array(np.asarray(x).astype(np.int32)) for x in (first, n, lead))
    return pa.RecordBatch.from_arrays([pa.array(sample), pa.array(whole), doc_ids.take(pa.array(text)), first, n, lead],
                                      [c.split()[0] for c in _FOUND.split(", ")])


def _places(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The places of all strings of some runs."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def _flat(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Of the open runs listed in the third column: start of the text, text, first place, size and lead."""
    _, starts = text_bytes(batch.column(1))
    lists = batch.column(2)
    text = np.repeat(np.arange(len(batch)), lists.value_lengths().fill_null(0).to_numpy())
    first, n, lead = (lists.flatten().field(k).to_numpy() for k in range(3))
    open_ = (lead >= 0) & (first + n + length - 1 <= np.diff(starts)[text])
    return starts[text[open_]], text[open_], first[open_], n[open_], lead[open_]


def _shared(names: DataFrame) -> DataFrame:
    """Samples that occur more than once, and whether in different bytes."""
    return names.groupBy("sample").agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most")).filter(
        "n > 1").select("sample", (F.col("least") != F.col("most")).alias("differs"))


def _listed(found: DataFrame) -> DataFrame:
    """Per doc_id all its found runs, and once more those that are the original of their bytes."""
    originals = found.groupBy("whole").agg(F.min(F.struct("doc_id", "first", "n", "lead", "differs")).alias("o")).select("o.*")
    return (found.select("doc_id", "first", "n", F.lit(PLAIN).alias("lead"))
            .union(originals.select("doc_id", "first", "n", F.when(F.col("differs"), F.col("lead")).otherwise(SETTLED)))
            .groupBy("doc_id").agg(F.collect_list(F.struct("first", "n", "lead")).alias("runs")))


def listed_runs(texts: DataFrame, length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """Per doc_id the ``runs`` that share their sample with another run; and likewise the blocks of open runs."""
    scratch = Scratch(texts.sparkSession, "suffix_dedup")

    def count_samples(batches):
        for batch in portions(batches, most=PORTION):
            name, whole, *_ = _runs(batch.column(1), length)
            order = np.lexsort((whole, name))
            name, whole = name[order], whole[order]
            begin = np.flatnonzero(np.append(True, name[1:] != name[:-1])[:len(name)])
            end = np.append(begin[1:], len(name)).astype(np.int64)[:len(begin)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(name[begin]), pa.array(end - begin), pa.array(whole[begin]), pa.array(whole[end - 1])],
                ["sample", "n", "least", "most"])

    def runs(batches):
        for batch in portions(batches, most=PORTION):
            yield _found(batch.column(0), *_runs(batch.column(1), length))

    def blocks(batches):
        for batch in portions(batches, most=PORTION):
            data, _ = text_bytes(batch.column(1))
            if len(data) < length:
                continue
            strings, cores = rolling_hashes(data, length), rolling_hashes(data, length - BLOCK + 1)
            start, text, first, n, lead = _flat(batch, length)
            place, run = _places(first, n), np.repeat(np.arange(len(n)), n)
            left = (first + lead)[run] - place  # from each string to its sample
            begin = np.flatnonzero(np.diff(run * length + left // BLOCK, prepend=-1))
            size, run, place, left = np.diff(np.append(begin, len(place))), run[begin], place[begin], left[begin]
            at = start[run] + place
            yield _found(batch.column(0), cores[at + left % BLOCK].view(np.int64), _whole(strings, at, size).view(np.int64),
                         text[run], place, size, np.zeros(len(at)))

    shared = scratch.land(_shared(texts.mapInArrow(count_samples, "sample long, n long, least long, most long")))
    found = scratch.land(texts.mapInArrow(runs, _FOUND).join(shared.hint("merge"), "sample").drop("sample"))
    of_runs = scratch.land(_listed(found))
    scratch.drop(shared, found)
    cut = scratch.land(texts.join(of_runs.hint("merge"), "doc_id").mapInArrow(blocks, _FOUND))
    shared = _shared(cut.select("sample", F.lit(1).alias("n"), F.col("whole").alias("least"), F.col("whole").alias("most")))
    found = scratch.land(cut.join(shared.hint("merge"), "sample").drop("sample"))
    of_blocks = scratch.land(_listed(found).withColumnRenamed("runs", "blocks"))
    scratch.drop(cut, found)
    return of_runs, of_blocks


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document (doc_id, text): ``n_bytes``, ``n_removed``, ``n_spans``, the removed ``spans`` and the bytes ``kept``."""
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def tuples(batches):
        for batch in portions(batches, most=PORTION):
            data, _ = text_bytes(batch.column(1))
            if len(data) < length:
                continue
            strings = rolling_hashes(data, length)
            start, text, first, n, _ = _flat(batch, length)
            place = _places(first, n)
            yield pa.RecordBatch.from_arrays([
                pa.array(strings[np.repeat(start, n) + place].view(np.int64)), batch.column(0).take(pa.array(np.repeat(text, n))),
                pa.array(place.astype(np.int32))], ["string", "doc_id", "place"])

    def cut(batches):
        for batch in portions(batches, most=PORTION):
            rows = []
            for doc_id, text, runs, blocks, firsts in zip(*(batch.column(k) for k in range(5))):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                marks = np.zeros(len(data) + 1, np.int64)
                for listed in (x for x in (runs, blocks) if x.is_valid):
                    first, n, lead = (listed.values.field(k).to_numpy() for k in range(3))
                    repeated = (lead == PLAIN) & ~np.isin(first, first[lead != PLAIN])
                    if listed is blocks:
                        places = np.setdiff1d(_places(first[lead >= 0], n[lead >= 0]), firsts.values.to_numpy() if firsts.is_valid else [])
                        first, n = np.append(first[repeated], places), np.append(n[repeated], np.ones(len(places), np.int64))
                    else:
                        first, n = first[repeated], n[repeated]
                    end = first + n + length - 1
                    np.add.at(marks, first[end <= len(data)], 1)
                    np.add.at(marks, end[end <= len(data)], -1)
                gone = np.cumsum(marks)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                spans = [{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
                kept = data[~gone].tobytes()
                rows.append((doc_id.as_py(), len(data), int(gone.sum()), len(spans), spans, kept, hashlib.sha256(kept).hexdigest()))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(),
                     pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])), pa.binary(), pa.string()]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "spans", "kept", "kept_sha256"]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    # Both uses of the texts with their lists are one plan, so Spark shuffles the texts once.
    of_runs, of_blocks = listed_runs(texts, length)
    listed = texts.join(of_runs.hint("merge"), "doc_id", "left").join(of_blocks.hint("merge"), "doc_id", "left")
    strings = listed.select("doc_id", "text", "blocks").mapInArrow(tuples, "string long, doc_id long, place int")
    firsts = strings.groupBy("string").agg(F.min(F.struct("doc_id", "place")).alias("o")).select("o.*").groupBy("doc_id").agg(
        F.collect_list("place").alias("firsts"))
    return listed.join(firsts.hint("merge"), "doc_id", "left").select("doc_id", "text", "runs", "blocks", "firsts").mapInArrow(cut, (
        "doc_id long, n_bytes long, n_removed long, n_spans long, spans array<struct<first: long, end: long>>, "
        "kept binary, kept_sha256 string"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document without the bytes of 100-byte strings that the corpus had before."""
    return without_repeats(spark.read.parquet(table_path(sf_dir, "documents"))).drop("spans", "kept")
