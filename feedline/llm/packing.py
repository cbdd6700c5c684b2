"""Pack tokenised documents into fixed-length sequences by bound-certified best-fit decreasing.

Pieces are dealt by hash into groups of bounded size, and each group is packed by itself. A group whose number of
sequences equals a lower bound from dual-feasible functions is certified: no packing of it is better. The others give
their loosest sequences up; the pieces of these meet pieces of other groups in fewer, mixed groups and are packed
again, and the new packing counts only where it needs fewer sequences. Where nearly all sequences are loose, each group
gives up only its emptiest ones, so that every round has fewer groups. Rounds end when one group is left.

Only documents longer than a sequence are cut. Defined cases: null text counts as empty and still has its end id;
rows that repeat an id are packed as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.scratch import Scratch, hash_bits
from feedline.llm.tokens import PORTION, encoder, vocabulary
from feedline.llm.words import portions
from feedline.session import ship_package, table_path

LENGTH = 4096
GROUP_PIECES = 50_000
LOOSE_SHARE = 0.005  # a sequence with more free room than this share of its length may be packed again
MOST_AGAIN = 0.7  # with a larger share of a round's pieces in loose sequences, only the emptiest of these are packed again

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = _PIECES + ", sequence_id long, offset long"


def token_pieces(documents: DataFrame, vocabulary_text: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """One row per piece of at most ``length`` ids: its place in its document, its length and its ids' checksum."""

    def cut(batches):
        for batch in portions(batches, most=PORTION):
            rows = []
            all_ids, starts = encoder(vocabulary_text).encode(batch.column(1))
            for doc_id, start, end in zip(batch.column(0).to_pylist(), starts, starts[1:]):
                ids = all_ids[start:end].tobytes() + end_id.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    ship_package(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(cut, _PIECES)


def fewest_bins(lengths: np.ndarray, room: int) -> int:
    """A number of bins that no packing can go below: the best of two families of dual-feasible functions.

    Such a function maps sizes so that whatever fits a bin still sums to at most one; the mapped sizes' sum, rounded up,
    is then a bound. The first family counts sizes over room - e fully and drops those under e; the second rounds (k + 1) x
    down to k steps.
    """
    counts = np.bincount(lengths, minlength=room + 1).astype(np.int64)
    sizes = np.arange(room + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    e = np.arange(0, room // 2 + 1)
    middle = total[room - e] - np.where(e > 0, total[np.maximum(e - 1, 0)], 0)
    best = int((number[room] - number[room - e] - (-middle // room)).max())
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        steps = np.where(scaled % room == 0, sizes * k, scaled // room * room)  # in units of 1 / (k * room)
        best = max(best, -(-int((counts * steps).sum()) // (k * room)))
    return best


def best_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of every length, longest first, each into the fullest bin that still holds it."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(room + 1)]
    levels, opened = 0, 0  # bit r of levels: some bin has exactly r ids of room
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        fits = levels >> n
        if fits:
            left = n + (fits & -fits).bit_length() - 1
            bin_ = with_room[left].pop()
            if not with_room[left]:
                levels ^= 1 << left
        else:
            left, bin_, opened = room, opened, opened + 1
        bins[i], offsets[i] = bin_, room - left
        if left > n:
            if not with_room[left - n]:
                levels |= 1 << (left - n)
            with_room[left - n].append(bin_)
    return bins, offsets, opened


def _group_packer(length: int, turn: int):
    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy(np.int64)
        bins, offsets, opened = best_fit_decreasing(lengths, length)
        if turn == 0 or opened < rows["sequence_id"].nunique():
            rows["sequence_id"], rows["offset"] = bins + (key[0] + (turn << 24)) * (1 << 32), offsets
        used = rows.groupby("sequence_id")["length"].transform("sum")
        certified = rows["sequence_id"].nunique() == fewest_bins(lengths, length)
        # A certified group still offers its one emptiest sequence: mixed with others it may fill up.
        loose = used == used.min() if certified else used < length * (1 - LOOSE_SHARE)
        rows["loose"] = loose & (used < length)
        sequences = rows[rows["loose"]].groupby("sequence_id")["length"].agg(["sum", "size"]).sort_values("sum", kind="stable")
        half = int((sequences["size"].cumsum() <= len(rows) / 2).sum())
        rows["emptiest"] = rows["sequence_id"].isin(sequences.index[:max(1, half)])
        return rows.drop(columns="pack_group")

    return pack_group


def pack(pieces: DataFrame, length: int = LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``token_pieces``), in as few sequences as found."""
    scratch = Scratch(pieces.sparkSession, "packing")
    open_ = scratch.land(pieces.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")}))
    done, turn, before = [], 0, open_.count()
    groups = max(1, -(-before // group_pieces))
    while True:
        packed = scratch.land(
            open_.withColumn("pack_group", F.pmod(hash_bits(
                # In later rounds the pieces of a sequence stay together, so that a group can keep its old packing.
                F.coalesce("sequence_id", F.hash("doc_id", "piece")), salt=turn), F.lit(groups)))
            .groupBy("pack_group").applyInPandas(_group_packer(length, turn), _PLACED + ", loose boolean, emptiest boolean"))
        if groups == 1:
            return reduce(DataFrame.union, [*done, packed.drop("loose", "emptiest")])
        loose, emptiest = packed.agg(F.count_if("loose"), F.count_if("emptiest")).first()
        again, left = ("loose", loose) if loose <= MOST_AGAIN * before else ("emptiest", emptiest)
        done.append(packed.filter(f"not {again}").drop("loose", "emptiest"))
        open_, turn, before = packed.filter(again).drop("loose", "emptiest"), turn + 1, left
        groups = max(1, min(groups - 1, -(-left // group_pieces)))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 ids of the word vocabulary, end id 1."""
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    return pack(token_pieces(documents, vocabulary("word_bpe_49k.json"), end_id=1))
