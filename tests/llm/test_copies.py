"""Exact, near and passage duplicates against brute force on all rows."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from feedline.llm import near_dedup
from feedline.llm.near_dedup import near_duplicates
from feedline.llm.radix_dedup import exact_duplicates
from feedline.llm.scratch import Scratch
from feedline.llm.suffix_dedup import without_repeats
from feedline.llm.words import shingle_sets

SPACES = re.compile(r"[\x20\x09-\x0D]+")


def test_exact_groups(documents, texts, nothing):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[SPACES.sub(" ", t or "")].append(i)
    want = {i: (g[0], len(g), i == g[0]) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents).collect()} == want
    assert exact_duplicates(nothing).count() == 0


def shingles(text, width):
    words = [w for w in SPACES.split((text or "").lower()) if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_groups(documents, texts, nothing, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 2)  # so that components of three are large ones
    sets = {i: shingles(t, 2) for i, t in texts.items()}
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a & b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = min(label[i], label[j])
    got = near_duplicates(documents, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), label[i]) for i in sets}
    assert near_duplicates(nothing).count() == 0


def test_tables_written_grow_with_the_texts_and_not_with_their_pairs(spark, monkeypatch):
    # Made-up texts: each changes other words of one and the same text, so that most are alike but few are linked.
    rng, words = random.Random(3), [f"w{i}" for i in range(150)]
    texts = [(i, " ".join(f"x{i}" if rng.random() < 0.04 else w for w in words)) for i in range(300)]
    rows, land = [], Scratch.land

    def counted(self, df):
        table = land(self, df)
        rows.append(table.count())
        return table

    monkeypatch.setattr(Scratch, "land", counted)
    near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), width=3)
    assert max(rows) <= len(near_dedup.GROUPS) * len(texts)


def test_members_of_a_long_list_are_moved_once(spark):
    lists = spark.range(1200).selectExpr("7L AS value", "id AS node")
    met = near_dedup._meet(lists, lists.select("node"), lambda rows: rows[["node"]], "node long")
    assert met.count() == 1200


def test_overlaps_tell_shingles_apart_that_share_half_their_hash(spark):
    words = [f"w{i}" for i in range(300_000)]
    hashes, _ = shingle_sets(pa.array(words), 1)
    seen, alike = {}, None
    for word, half in zip(words, (hashes >> np.uint64(32)).tolist()):
        alike = alike or (half in seen and [seen[half], word])
        seen[half] = word
    text = " ".join([*alike, "x", "y"])
    rows = near_duplicates(spark.createDataFrame([(1, text), (2, text + " z")], "doc_id long, text string"), width=1).collect()
    assert {r.component_id for r in rows} == {1}  # four of five words in common: just 80%


def test_repeated_passages(documents, texts, nothing):
    seen, want = set(), {}
    for i, t in texts.items():
        data = (t or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        want[i] = (bytes(b for b, g in zip(data, gone) if not g), len(re.findall(b"\1+", gone)))
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in without_repeats(documents).collect()} == want
    assert without_repeats(nothing).count() == 0
