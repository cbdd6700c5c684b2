"""Periodic runs against a search of all periods."""

import hashlib
import random

import numpy as np
import pytest

from feedline.llm.periodic_runs import collapsed, fragments, run_digests


def all_runs(words):
    """Start, length and period of every run, from the equal words of each period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > at and end - at + q >= max(6, 4 * q):
                found.setdefault((at, end - at + q), q)  # the smallest period of the stretch
            at = end + 1
    return sorted((a, n, q) for (a, n), q in found.items())


def made_up(seed):
    rng = random.Random(seed)
    words = []
    while len(words) < 400:
        unit = [rng.choice("abc") for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 13, 31, 60]))]
        words += (unit * rng.randrange(1, 8))[:rng.randrange(1, 250)]
    return words[:rng.randrange(4, 400)]


@pytest.fixture(scope="module")
def repetitive():
    thue = "a"
    for _ in range(9):
        thue += thue.translate(str.maketrans("ab", "ba"))
    fixed = [["x"] * 700, ["x"] * 5, ["x"] * 6, list("ab") * 3, list("ab") * 4, list("abcdefg") * 40 + ["a"], list(thue), []]
    return fixed + [made_up(s) for s in range(120)]


def test_fragments_cover_all_runs(repetitive):
    number = {w: i + 1 for i, w in enumerate(sorted({w for t in repetitive for w in t}))}
    hashes = np.array([number[w] for t in repetitive for w in t], np.uint64)
    starts = np.cumsum([0, *map(len, repetitive)])
    found = {}
    for text, q, first, last in zip(*(x.tolist() for x in fragments(hashes, starts))):
        assert all(repetitive[text][i] == repetitive[text][i + q] for i in range(first, last) if i + q < len(repetitive[text]))
        found.setdefault((text, q), set()).update(range(first, last))
    for text, words in enumerate(repetitive):
        for start, length, q in all_runs(words):
            assert set(range(start, start + length - q)) <= found[text, q]


def test_runs_and_what_is_left(spark, repetitive, texts, documents, nothing):
    rows = spark.createDataFrame([(i, " \n".join(t)) for i, t in enumerate(repetitive)], "doc_id long, text string")
    want = {i: t for i, t in enumerate(repetitive)}
    for data, want in ((rows, want), (documents, {i: (t or "").encode().split() for i, t in texts.items()})):
        want = {i: [w if isinstance(w, str) else w.decode() for w in t] for i, t in want.items()}
        digests = {r.doc_id: r for r in run_digests(data).collect()}
        got = {r.doc_id: r for r in collapsed(data).collect()}
        assert len(got) == len(want)
        for i, words in want.items():
            runs = all_runs(words)
            assert [tuple(r) for r in got[i].runs] == sorted(runs, key=lambda r: (r[0], r[2])), i
            gone = {k for a, n, q in runs for k in range(a + q, a + n)}
            assert (got[i].n_words, got[i].text) == (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))
            best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
            lines = "".join(f"{a},{n},{q}\n" for a, n, q in sorted(runs, key=lambda r: (r[0], r[2])))
            assert tuple(digests[i])[1:] == (len(runs), *best, best[1] and 1000 * best[1] // best[2], hashlib.sha256(lines.encode()).hexdigest(),
                                             hashlib.sha256(got[i].text.encode()).hexdigest())
    assert collapsed(nothing).count() == run_digests(nothing).count() == 0
