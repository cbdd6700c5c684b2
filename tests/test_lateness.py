"""Lateness of records against a plain walk through every partition."""

import math
import random

from builders import at, envelope
from datetime import timedelta

from feedline.operators.lateness import lateness_summary, with_lateness


def test_lateness_equals_a_walk_in_offset_order(spark):
    rng = random.Random(3)
    rows = [(None, None, p, o, at(1) + timedelta(microseconds=o * 50_000 - rng.choice([0, 0, 0, rng.randrange(5_000_000)])))
            for p, n in ((0, 700), (1, 1), (2, 45)) for o in range(n)]
    rng.shuffle(rows)
    expected = {}
    for p in (0, 1, 2):
        latest, late = None, []
        for ts in (r[4] for r in sorted((r for r in rows if r[2] == p), key=lambda r: r[3])):
            latest = max(latest or ts, ts)
            late.append((latest - ts) // timedelta(microseconds=1))
        late.sort()
        n = len(late)
        expected[p] = (n, sum(x > 0 for x in late), late[math.ceil(n / 2) - 1], late[math.ceil(n * 99 / 100) - 1], late[-1])
    records = envelope(spark, rows)
    got = lateness_summary(with_lateness(records, block_bits=4), {"p50": 500, "p99": 990}).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected
    assert lateness_summary(with_lateness(records.limit(0)), {"p99": 990}).count() == 0
