"""Importance resampling against a plain calculation over all features."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedline.llm import resampling
from feedline.llm.scratch import Scratch

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def expected(texts, target, percent):
    found = {i: features(t) for i, t in texts.items()}
    s, t = (Counter(b for _, buckets in some for b in buckets) for some in (found.values(), map(features, target)))
    n_all, n_target = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n_all / ((s[b] + 1) * n_target)))
    rows = {}
    for i, (n_words, buckets) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = sorted((i for i in rows if found[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(fit[:percent * len(fit) // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize("segment_rows", [5, 1_000_000])
def test_draw_equals_plain_calculation(spark, documents, texts, monkeypatch, segment_rows):
    monkeypatch.setattr(resampling.ranked, "__defaults__", (segment_rows,))
    target = [texts[3], texts[4], None, "", "b" * 100 + " Long WORDS é"]
    rows = resampling.resampled(documents, spark.createDataFrame([(t, "x") for t in target], "text string, doc_id string"), percent=40)
    want = expected(texts, target, 40)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in rows.collect()} == want
    assert sum(row[3] is not None for row in want.values()) > 10


def test_odd_rows(spark, nothing, texts):
    target = spark.createDataFrame([("a b",)], "text string")
    assert resampling.resampled(nothing, target).count() == 0
    rows = spark.createDataFrame([(None, texts[0]), (1, texts[0]), (1, texts[0]), (2, None)], "doc_id long, text string")
    got = resampling.resampled(rows, target.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 4


def test_equal_scores_rank_by_id_over_many_segments(spark):
    scores = spark.range(1000).select(F.col("id").alias("row"), (999 - F.col("id")).alias("doc_id"), (F.col("id") % 7).alias("score"))
    ranks = resampling.ranked(scores.repartition(5), 1000, 400, Scratch(spark, "ranks"), segment_rows=50).collect()
    order = sorted(range(1000), key=lambda i: (-(i % 7), 999 - i))[:400]
    assert {r.row: r["rank"] for r in ranks} == {i: n for n, i in enumerate(order, 1)}
