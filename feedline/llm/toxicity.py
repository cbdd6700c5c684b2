"""Toxicity scores: gradient-boosted trees over a few dense features, with isotonic calibration.

The features of a text are densities of a learned lexicon (whole words, and word starts for inflected or compounded forms), how
many of its hits stand near a word of the second person, and shares of capitals, exclamation and question marks and obfuscated
words (letters mixed with digits or signs). Labelled training documents are split three ways by hash: one part
teaches the lexicon, one the trees, one the calibration, so that none is fitted to what an earlier step has seen.

At most about ``TRAINING_ROWS`` labelled documents are used, a hash sample of them; scoring covers every whole text.

Defined cases: null and empty texts have all features 0 and get a score like any other; a document with
several label rows counts as toxic if one says so; without toxic training documents every score is 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.scratch import Scratch, hash_bits
from feedline.llm.words import portions, text_bytes, word_hashes
from feedline.session import table_path

TRAINING_ROWS = 30_000
LEXICON_WORDS = 5_000
START_BYTES = (4, 5, 6)
NEAR = 5
PREDICTED_FROM = 0.7
SECOND_PERSON = ("you", "your", "yours", "yourself", "ur", "u", "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos",
                 "du", "dich", "dir", "dein", "deine", "sie", "ihr", "euch", "usted", "ustedes", "vosotros", "ti", "tus")


def _forms(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all words and of their starts (0 where the word is no longer than that), and the words' start per text."""
    words, starts = word_hashes(texts)
    forms = [words]
    for n in START_BYTES:
        cut, _ = word_hashes(texts, first_bytes=n)
        forms.append(np.where(cut == words, np.uint64(0), cut + np.uint64(n)))
    return forms, starts


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and log-odds of the word forms that mark toxic texts most, from rows with text and toxic."""

    def count(batches):
        for batch in portions(batches):
            forms, starts = _forms(batch.column(0))
            text_of = np.repeat(np.arange(len(batch)), np.diff(starts))
            toxic = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), np.int64)
            pairs = np.unique(np.concatenate([np.stack([f, text_of.astype(np.uint64)], 1)[f > 0] for f in forms]), axis=0)
            form, index, n = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
            hits = np.bincount(index, toxic[pairs[:, 1].astype(np.int64)], minlength=len(form)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(form.view(np.int64)), pa.array(hits), pa.array(n - hits)], ["form", "hits", "misses"])

    rows = labelled.select("text", "toxic")
    totals = rows.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (totals[0] or 0), (totals[1] or 0)
    counts = rows.mapInArrow(count, "form long, hits long, misses long").groupBy("form").agg(
        F.sum("hits").alias("hits"), F.sum("misses").alias("misses"))
    weight = F.log((F.col("hits") + 0.5) / (toxic + 1)) - F.log((F.col("misses") + 0.5) / (clean + 1))
    found = (counts.filter("hits >= 3").select("form", weight.alias("weight")).filter("weight > 2.5")
             .orderBy(F.desc("weight"), "form").limit(LEXICON_WORDS).collect())
    found.sort(key=lambda r: r["form"] % 2**64)
    return (np.array([r["form"] for r in found], np.int64).view(np.uint64), np.array([r["weight"] for r in found], float))


def features(texts: pa.Array, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of features per text."""
    known, weights = lexicon
    forms, starts = _forms(texts)
    counts, n = np.diff(starts), len(forms[0])
    text_of = np.repeat(np.arange(len(counts)), counts)
    score = np.zeros(n)
    if len(known):
        for form in forms:
            at = np.minimum(np.searchsorted(known, form), len(known) - 1)
            score = np.maximum(score, np.where(known[at] == form, weights[at], 0.0))
    hit = score > 0
    second, _ = word_hashes(pa.array(SECOND_PERSON))
    you = np.flatnonzero(np.isin(forms[0], second))
    near = np.zeros(n, bool)
    places = np.flatnonzero(hit)
    if len(you) and len(places):
        after = np.searchsorted(you, places)
        for other in (you[np.minimum(after, len(you) - 1)], you[np.maximum(after - 1, 0)]):
            near[places] |= (np.abs(other - places) <= NEAR) & (text_of[other] == text_of[places])
    data, bounds = text_bytes(texts)
    share = lambda flags, whole: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds]) / np.maximum(whole, 1)
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    letters = np.diff(np.concatenate([[0], np.cumsum(letter)])[bounds])
    odd = np.isin(data, np.frombuffer(b"0123456789*@$%#_", np.uint8))
    inside = np.zeros(len(data), bool)
    inside[1:-1] = odd[1:-1] & letter[:-2] & letter[2:]
    total = lambda values: np.bincount(text_of, values, minlength=len(counts))
    return np.stack([
        total(hit) / np.maximum(counts, 1), total(score) / np.maximum(counts, 1), np.minimum(total(hit), 20),
        np.minimum(total(score), 100), total(near) / np.maximum(counts, 1), share((data >= 65) & (data <= 90), letters),
        share((data == 33) | (data == 63), np.diff(bounds)), share(inside, counts), np.log1p(counts)], 1)


def with_features(rows: DataFrame, lexicon: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Replace the text of rows (doc_id, text, ...) by an array column ``features``."""
    others = [c for c in rows.columns if c != "text"]

    def measure(batches):
        for batch in portions(batches):
            table = features(batch.column("text"), lexicon)
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]), pa.array(table.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), values], [*others, "features"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*others).schema)
    return rows.mapInArrow(measure, schema + ", features array<double>")


def score_texts(documents: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """``score`` (0 to 1) for each document, learned from ``labels`` (doc_id, toxic)."""
    spark = documents.sparkSession
    labels = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    sampled = min(1.0, TRAINING_ROWS / max(1, labels.count()))
    picked = labels.filter(hash_bits(F.col("doc_id"), salt=seed) < int(sampled * 2**60))
    train = Scratch(spark, "toxicity").land(documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))  # TRAINING_ROWS at most
    part = F.pmod(hash_bits(F.col("doc_id"), salt=seed + 1), F.lit(10))
    lexicon = learn_lexicon(train.filter(part < 4))
    vector = array_to_vector("features").alias("features")
    rows = with_features(train.filter(part >= 4).select("text", F.col("toxic").cast("double").alias("label"), (part < 7).alias("trees")), lexicon)
    rows = Scratch(spark, "toxicity").land(rows.coalesce(2)).coalesce(2)
    everything = with_features(documents.select("doc_id", "text"), lexicon)
    if rows.filter("trees").agg(F.count_distinct("label")).first()[0] < 2:
        return everything.select("doc_id", F.lit(0.0).alias("score"))
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=seed).fit(rows.filter("trees").select("label", vector))
    margin = lambda df: trees.transform(df).withColumn("margin", vector_to_array("rawPrediction")[1])
    curve = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(
        margin(rows.filter("not trees").select("label", vector)).select("label", "margin"))
    scored = margin(everything.select("doc_id", vector)).select("doc_id", "margin")
    return curve.transform(scored).select("doc_id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "score")).alias("score"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a third of the documents, by checksum of the id, never teaches the model."""
    documents, labels = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = score_texts(documents, labels.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))
