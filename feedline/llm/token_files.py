"""Compressed token-id files: a static range asymmetric numeral system over independent blocks.

Documents are range-partitioned by id and tokenised once, into blocks of whole documents. A first pass over the blocks counts
every id; the counts, scaled to a power of two, are the one frequency table that all blocks share. Each block is encoded by itself:
many interleaved states each code every ``LANES``-th id, so NumPy handles a step of all states at once. A
block holds its documents' ids and lengths, a checksum, and checkpoints (states and read position) at which
decoding can start, so blocks and parts of blocks decode in parallel.

A folder of such files has ``table`` (id, frequency) and ``blocks``, both Parquet: Spark commits
finished tasks only, and any store that Spark reaches will do.

Defined cases: null text counts as empty; every document ends with the end id, so none is lost; rows that repeat an
id follow each other; an empty table gives empty files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.scratch import Scratch
from feedline.llm.tokens import PORTION, encoder, forget_encoders, vocabulary
from feedline.llm.words import portions
from feedline.session import ship_package, table_path

LANES = 2048
BLOCK_IDS = 1 << 19
CHECKPOINT_STEPS = 64
# A block is a row of some MB, and Spark reads up to 4,096 rows of a row group at once.
_FEW_BLOCKS = {"parquet.block.row.count.limit": 4}
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
LOW = np.uint64(1 << 31)  # a state stays at or above this and below 2**63

# Ids of a block before coding: the low halves of all, then the high halves, which are mostly zero and compress to nothing.
_RAW = "part int, block int, doc_ids binary, lengths binary, halves binary"
_BLOCKS = ("part int, block int, first_id long, n_ids long, doc_ids binary, lengths binary, "
           "words binary, states binary, positions binary, checksum long")


def scaled_frequencies(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Frequencies of at least 1 that sum to 2**bits, near the shares of ``counts``; and bits."""
    bits = max(20, int(len(ids)).bit_length() + 2)
    scaled = np.maximum(1, (counts.astype(float) * 2**bits / counts.sum()).astype(np.int64))
    over = int(scaled.sum()) - 2**bits
    for i in np.argsort(-scaled, kind="stable"):  # the largest can give or take most
        step = min(over, int(scaled[i]) // 2) if over > 0 else over
        scaled[i] -= step
        over -= step
        if not over:
            break
    return scaled, bits


class Coder:
    """Encodes and decodes arrays of ids with one shared frequency table."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray, bits: int):
        size = int(ids.max()) + 1
        self.bits = np.uint64(bits)
        self.frequency, self.start = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.frequency[ids] = frequencies
        self.start[ids] = np.cumsum(frequencies) - frequencies
        self.symbol = np.repeat(ids.astype(np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The 32-bit words, and per checkpoint the states and the position of the next word."""
        states, words, at, taken = np.full(LANES, LOW), [], [], 0
        steps = -(-len(ids) // LANES)
        for step in range(steps - 1, -1, -1):  # backwards, so that decoding runs forwards
            part = ids[step * LANES:(step + 1) * LANES]
            f, x = self.frequency[part], states[:len(part)]
            full = x >= (f << (np.uint64(63) - self.bits))
            words.append(x[full].astype("<u4"))
            taken += len(words[-1])
            x = np.where(full, x >> np.uint64(32), x)
            quotient = x // f
            states[:len(part)] = (quotient << self.bits) + (x - quotient * f) + self.start[part]
            if step % CHECKPOINT_STEPS == 0:
                at.append((states.copy(), taken))
        at.reverse()
        return (b"".join(w.tobytes() for w in reversed(words)), np.array([s for s, _ in at], "<u8").reshape(-1, LANES),
                np.array([taken - t for _, t in at], "<i8"))

    def decode(self, words: bytes, states: np.ndarray, position: int, count: int) -> np.ndarray:
        """``count`` ids from one checkpoint on."""
        words, out = np.frombuffer(words, "<u4"), np.empty(count, np.uint32)
        states, mask = states.astype(np.uint64), np.uint64((1 << int(self.bits)) - 1)
        for at in range(0, count, LANES):
            x = states[:min(LANES, count - at)]
            slot = x & mask
            part = out[at:at + len(x)] = self.symbol[slot]
            x = self.frequency[part] * (x >> self.bits) + slot - self.start[part]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << np.uint64(32)) | words[position:position + len(low)]
            position += len(low)
            states[:len(x)] = x
        return out


def _row(schema: str, values: list) -> pa.RecordBatch:
    fields = [c.split() for c in schema.split(", ")]
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([v], types[t]) for v, (_, t) in zip(values, fields)], [n for n, _ in fields])


def _ids(halves: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(halves, "<u2").reshape(2, -1).T).view("<u4").ravel()


@contextmanager
def _few_rows_at_a_time(spark: SparkSession, rows: int = 2) -> Iterator[None]:
    """A block is a row of some MB: by default, all blocks of a task would go to its Python worker at once."""
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def write_token_files(documents: DataFrame, folder: str, vocabulary_text: str, end_id: int) -> None:
    """Encode all texts, in ascending doc_id order, into ``folder``."""
    spark = documents.sparkSession
    scratch = Scratch(spark, "token_blocks")

    def tokenise(batches):
        from pyspark import TaskContext

        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0
        end = end_id.to_bytes(4, "little")

        def block():
            ids = np.frombuffer(b"".join(ids for _, ids in held), "<u2").reshape(-1, 2)
            return _row(_RAW, [part, number, np.array([d or 0 for d, _ in held], "<i8").tobytes(),
                               np.array([len(ids) // 4 for _, ids in held], "<i8").tobytes(), ids.T.tobytes()])

        for batch in portions(batches, most=PORTION):
            all_ids, starts = encoder(vocabulary_text).encode(batch.column(1))
            for doc_id, first, last in zip(batch.column(0).to_pylist(), starts, starts[1:]):
                held.append((doc_id, all_ids[first:last].tobytes() + end))
                size += len(held[-1][1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    def count(batches):
        forget_encoders()
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for halves in batch.column(0):
                more = np.bincount(_ids(halves.as_py()), minlength=len(totals))
                more[:len(totals)] += totals
                totals = more
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(totals[seen])], ["id", "n"])

    with _few_rows_at_a_time(spark, 500):
        raw = scratch.land(documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                           .mapInArrow(tokenise, _RAW), **_FEW_BLOCKS)
    with _few_rows_at_a_time(spark):
        counts = (raw.select("halves").mapInArrow(count, "id long, n long")
                  .groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas())  # one row per id of the vocabulary
    ids = counts["id"].to_numpy(np.int64)
    frequencies, bits = scaled_frequencies(ids, counts["n"].to_numpy(np.int64)) if len(ids) else (ids, 0)
    spark.createDataFrame(list(zip(ids.tolist(), frequencies.tolist())), "id long, frequency long").coalesce(1).write.parquet(
        f"{folder}/table")

    def encode(batches):
        forget_encoders()
        coder = None
        for batch in batches:
            coder = coder or Coder(ids, frequencies, bits)
            for row in range(len(batch)):
                part, number, doc_ids, lengths, halves = (column[row].as_py() for column in batch.columns)
                data = _ids(halves)
                words, states, positions = coder.encode(data)
                yield _row(_BLOCKS, [part, number, int(np.frombuffer(doc_ids, "<i8")[0]), len(data), doc_ids, lengths, words,
                                     states.tobytes(), positions.tobytes(), zlib.crc32(data)])

    with _few_rows_at_a_time(spark):
        raw.mapInArrow(encode, _BLOCKS).write.options(**_FEW_BLOCKS).parquet(f"{folder}/blocks")
    scratch.drop(raw)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, in parallel over blocks: doc_id, start (ids of all documents before it) and ``ids``, as
    little-endian unsigned 32-bit integers. A block whose checksum does not match stops the job."""
    ship_package(spark)
    table = spark.read.parquet(f"{folder}/table").orderBy("id").toPandas()
    ids, frequencies = table["id"].to_numpy(np.int64), table["frequency"].to_numpy(np.int64)

    def decode(batches):
        coder = None
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                coder = coder or Coder(ids, frequencies, int(frequencies.sum()).bit_length() - 1)
                states = np.frombuffer(row["states"], "<u8").reshape(-1, LANES)
                step = LANES * CHECKPOINT_STEPS
                data = np.concatenate([
                    coder.decode(row["words"], states[k], int(p), min(step, row["n_ids"] - k * step))
                    for k, p in enumerate(np.frombuffer(row["positions"], "<i8"))]).astype("<u4").tobytes()
                if zlib.crc32(data) != row["checksum"]:
                    raise ValueError(f"block {row['block']} of part {row['part']} is damaged")
                ends = np.cumsum(np.frombuffer(row["lengths"], "<i8"))
                starts = ends - np.frombuffer(row["lengths"], "<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(starts + row["base"]),
                     pa.array([data[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())], ["doc_id", "start", "ids"])

    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    # Ids before each part, over one row per part; then before each block, within its part.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"), F.min("first_id").alias("first_id"))
    before = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before(Window.orderBy("first_id", "part"))), F.lit(0)).alias("base"))
    starts = blocks.select("part", "block", F.coalesce(
        F.sum("n_ids").over(before(Window.partitionBy("part").orderBy("block"))), F.lit(0)).alias("earlier"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("base") + F.col("earlier")).alias("base"))
    return blocks.join(starts.hint("merge"), ["part", "block"]).mapInArrow(decode, "doc_id long, start long, ids binary")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as compressed ids of the byte vocabulary, end id 0, and describe them as read back."""
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = Scratch(spark, "token_files").folder()
    write_token_files(documents, folder, vocabulary("byte_bpe_50k.json"), end_id=0)
    rows = read_token_files(spark, folder)
    return rows.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))
