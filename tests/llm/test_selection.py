"""Quality rules, toxicity, URL templates, shards and source mix."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedline.llm import mixing, sharding, url_templates
from feedline.llm.quality_rules import binomial_tail, judged
from feedline.llm.toxicity import score_texts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_counts(spark, documents, texts, nothing):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in judged(documents, labels).collect()}
    for i, t in texts.items():
        words, runs = WORDS.findall(t or ""), defaultdict(list)
        for at in range(len(words) - 7):
            runs[tuple(words[at:at + 8])].append(at)
        repeated = {at + k for places in runs.values() if len(places) > 1 for at in places for k in range(8)}
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(words), len(repeated)), i
        assert rows[i].kept == (not rows[i].base_failed)  # three labels allow no cutoff
    assert judged(nothing, labels).count() == 0


def test_cutoffs_reject_marked_text_and_spare_good_text(spark):
    rows = [(i, " ".join(f"w{i}n{k}" + "***" * (i % 5 == 0) for k in range(30)), "en", int(i % 5 > 0)) for i in range(5000)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    verdicts = Counter((r.doc_id % 5 > 0, r.kept) for r in judged(data, data.select("doc_id", "quality")).collect())
    assert verdicts == {(True, True): 4000, (False, False): 1000}


@pytest.mark.parametrize("n,k,rate", [(50, 0, 0.05), (400, 3, 0.02), (5000, 20, 0.01), (10, 9, 0.5)])
def test_binomial_tail(spark, n, k, rate):
    exact = sum(math.comb(n, i) * rate**i * (1 - rate)**(n - i) for i in range(k + 1)) if k < n * rate else 1.0
    assert spark.range(1).select(binomial_tail(F.lit(n), F.lit(k), rate)).first()[0] == pytest.approx(exact, rel=1e-9)


def test_toxicity_on_documents_it_has_not_seen(spark, documents, nothing):
    # The insults are made up.
    rows = [(i, " ".join([f"w{(i * 7 + k) % 900}" for k in range(40)] + ["you", "zorgface", "blimpo"] * (i % 4 == 0)), int(i % 4 == 0))
            for i in range(1200)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in score_texts(data, data.filter("doc_id < 900").select("doc_id", "toxic")).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(900, 1200))
    labels = data.select("doc_id", "toxic")
    assert all(0 <= r.score <= 1 for r in score_texts(documents, labels.limit(0)).collect())
    assert score_texts(nothing, labels).count() == 0


def test_url_parts_rules_and_templates(spark):
    urls = [None, "no scheme", "HTTP://A.Example.NET/en/x?q#f", "http://example.com/de/1", "x://b.org", "http://net/"]
    host, path = url_templates.host_and_path(F.col("u"))
    rule, _ = url_templates.matching_rule(F.col("h"), F.col("p"))
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select(host.alias("h"), path.alias("p")).select("h", "p", rule).collect()
    assert [tuple(r) for r in rows] == [("", "", None), ("", "", None), ("a.example.net", "/en/x", "example.net/en/"),
                                        ("example.com", "/de/1", "example.com/de/"), ("b.org", "", None), ("net", "/", "net/")]
    pages = [("h.test", f"/{'spam' if i % 3 == 0 else 'news'}/{i}", None if i % 5 == 0 else i % 3 == 0) for i in range(600)]
    judged_pages = url_templates.judged(spark.createDataFrame(pages, "host string, path string, bad boolean")).collect()
    assert {(r.path.split("/")[1], r.template, r.verdict) for r in judged_pages} == {
        ("spam", "h.test/spam/*", "block"), ("news", "h.test/news/*", "allow")}
    assert url_templates.judged(spark.createDataFrame([], "host string, path string, bad boolean")).count() == 0


def test_a_small_bad_branch_on_a_large_host_is_blocked(spark):
    i = F.col("id")
    pages = spark.range(100_000).select(
        F.lit("h.test").alias("host"), F.concat(F.lit("/"), F.when(i < 60, "spam").otherwise(i.cast("string")), F.lit("/"), i).alias("path"), (i < 60).alias("bad"))
    verdicts = url_templates.judged(pages).groupBy("bad", "verdict").count().collect()
    assert {tuple(r) for r in verdicts} == {(True, "block", 60), (False, "allow", 99_940)}


def test_paths_that_differ_late_get_their_own_templates(spark):
    deep = "/".join("abcdefghij")
    pages = [("h.test", f"/{deep}/{'spam' if i % 3 == 0 else 'news'}/{i}/x", i % 3 == 0) for i in range(600)]
    pages += [("h.test", "/" + "y/" * 40, False), ("h.test", "", False)]
    judged_pages = url_templates.judged(spark.createDataFrame(pages, "host string, path string, bad boolean")).collect()
    start = "h.test" + "/*" * 10
    assert {(r.template, r.verdict) for r in judged_pages} == {
        (f"{start}/spam/*/*", "block"), (f"{start}/news/*/*", "allow"), ("h.test" + "/*" * 41, "allow"), ("h.test", "allow")}
    assert len(judged_pages) == len(pages)


def test_shards_are_even_and_keep_rows(documents, texts, nothing, scratch):
    longest = max(texts)  # larger than a shard of the others
    rows = sharding.reshard(documents.filter(F.col("doc_id") < longest), F.lit(0), 3, f"{scratch}/shards").collect()
    assert {r.doc_id: r.text for r in rows} == {i: t for i, t in texts.items() if i < longest}
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) <= 600
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.reshard(nothing, F.lit(0), 3, f"{scratch}/none").count() == 0


def test_flow_moves_no_more_than_the_surplus():
    sent = sharding.cheapest_flow({0: 90, 1: 30, 2: 0}, {0: 40, 1: 40, 2: 40})
    assert sent == {(0, 0): 40, (1, 1): 30, (0, 1): 10, (0, 2): 40}


def test_mix_meets_its_targets(documents, texts, nothing):
    limits = {r.source: r for r in mixing.thresholds(documents).collect()}
    words = {i: len(WORDS.findall(t or "")) for i, t in texts.items()}
    total = sum(words.values())
    assert sum(r.target for r in limits.values()) == pytest.approx(1.5 * total)
    taken, largest = Counter(), Counter()
    for r in documents.select("doc_id", "source").collect():
        largest[r.source] = max(largest[r.source], words[r.doc_id])
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns
    copies = Counter()
    for r in mixed.collect():
        taken[r.source] += words[r.doc_id]
        copies[r.doc_id] += 1
    assert max(copies.values()) <= 2
    for source, r in limits.items():
        assert r.target <= 2 * r.source_size and abs(taken[source] - r.target) <= largest[source] / 2 + 1
    assert mixing.mix(nothing).count() == 0
