"""Window edges, labels, report lines, running counts and the interval grid."""

import re

from pyspark.sql import functions as F

from builders import at, change_json, envelope, step_metrics
from feedline.functions.timefmt import report_line, window_label
from feedline.operators import records, windows


def changes_of(spark, rows):
    env = envelope(spark, [(u, change_json(u, server), 0, i, ts) for i, (u, server, ts) in enumerate(rows)])
    return records.decoded(records.decode_topic(env))


EDGE = [("a", "s", at(0, 0, 0)), ("a", "s", at(0, 0, 9)), ("b", "s", at(0, 5, 0))]


def test_hopping_window_edges(spark):
    counts = windows.windowed_distinct(changes_of(spark, EDGE), "server_name", "user", "record_ts",
                                       "5 minutes", "1 minute").collect()
    assert len(counts) == 10 and all(r["users"] == 1 for r in counts)
    first = [r for r in counts if r["window_start"].replace(tzinfo=None).isoformat() == "2024-01-01T00:00:00"]
    assert len(first) == 1


def test_window_label_and_report_line(spark):
    df = spark.createDataFrame([("s", at(0, 0), at(0, 5), 1)], "k STRING, a TIMESTAMP, b TIMESTAMP, n BIGINT")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(window_label(F.col("k"), F.col("a"), F.col("b")).alias("l"),
                        report_line(F.col("a"), F.col("a") + F.expr("INTERVAL 10 SECONDS"), F.col("k"),
                                    F.col("n")).alias("r")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["l"] == "s : 2024-01-01T00:00:00Z -> 2024-01-01T00:05:00Z"
    assert row["r"] == "2024-01-01T00:00:00 -> 2024-01-01T00:00:10 -> s -> 1"


def test_tumbling_gives_two_lines(spark):
    counts = windows.windowed_distinct(changes_of(spark, EDGE), "server_name", "user", "record_ts",
                                       "10 seconds").collect()
    assert sorted((r["window_start"].replace(tzinfo=None).isoformat(), r["users"]) for r in counts) == [
        ("2024-01-01T00:00:00", 1), ("2024-01-01T00:05:00", 1)]


def test_duplicates_do_not_change_distinct_counts(spark):
    rows = EDGE + EDGE + [("A", "s", at(0, 0, 1)), ("a ", "s", at(0, 0, 2))]
    counts = windows.windowed_distinct(changes_of(spark, rows), "server_name", "user", "record_ts",
                                       "10 seconds").collect()
    got = {r["window_start"].replace(tzinfo=None).isoformat(): r["users"] for r in counts}
    assert got == {"2024-01-01T00:00:00": 3, "2024-01-01T00:05:00": 1}


def test_running_counts_match_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [(rnd.choice("abcdef"), rnd.choice(["s", "t"]), at(0, rnd.randrange(12), rnd.randrange(60)))
            for _ in range(300)]
    changes = changes_of(spark, rows)
    got = windows.running_distinct(changes, "server_name", "user", "record_ts", "5 minutes", "1 minute",
                                   order=["record_ts", "partition", "offset"]).collect()
    ordered = sorted(changes.collect(), key=lambda r: (r["record_ts"], r["partition"], r["offset"]))
    want = {}
    seen = {}
    for r in ordered:
        t = r["record_ts"].timestamp()
        minute = int(t // 60)
        for k in range(5):
            start = (minute - k) * 60
            key = (r["server_name"], start)
            seen.setdefault(key, set()).add(r["user"])
            want[(r["offset"], start)] = len(seen[key])
    assert len(got) == len(want) == 5 * len(rows)
    for g in got:
        assert want[(g["offset"], int(g["window_start"].timestamp()))] == g["users"]


def test_running_counts_move_rows_once_not_once_per_window(spark):
    changes = changes_of(spark, [(f"user {i}", "s", at(0, i % 3, 7)) for i in range(600)])
    moved = []
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for windows_of_a_row, size in ((1, "1 minute"), (5, "5 minutes")):
            got = windows.running_distinct(changes, "server_name", "user", "record_ts", size, "1 minute",
                                           order=["record_ts", "partition", "offset"])
            assert len(got.collect()) == windows_of_a_row * 600
            moved.append(sum(step_metrics(got, "shuffleRecordsWritten", "Exchange")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert 600 < moved[1] < 1.5 * moved[0]


def test_running_counts_sort_rows_before_they_become_one_per_window(spark):
    got = windows.running_distinct(changes_of(spark, EDGE), "server_name", "user", "record_ts", "5 minutes", "1 minute",
                                   order=["record_ts", "partition", "offset"])
    steps = re.findall(r"\b(Generate|Window|Sort|ObjectHashAggregate) ", got._jdf.queryExecution().executedPlan().toString())
    assert steps[0] == "Generate", "the last step that holds rows comes before they are multiplied"


def test_running_counts_with_unknown_members_servers_and_repeated_rows(spark):
    rows = [("s", None, at(0, 0, 1), 0), ("s", "a", at(0, 0, 2), 1), ("s", "a", at(0, 0, 2), 1), ("s", None, at(0, 1, 3), 2),
            (None, "a", at(0, 0, 4), 3), ("s", "b", None, 4)]
    df = spark.createDataFrame(rows, "server STRING, user STRING, ts TIMESTAMP, offset BIGINT")
    got = windows.running_distinct(df, "server", "user", "ts", "2 minutes", "1 minute", order=["ts", "offset"]).collect()
    base = int(at(0).timestamp())
    assert sorted((r["offset"], int(r["window_start"].timestamp()) - base, r["users"]) for r in got) == [
        (0, -60, 1), (0, 0, 1), (1, -60, 2), (1, -60, 2), (1, 0, 2), (1, 0, 2), (2, 0, 2), (2, 60, 1)]


def test_running_counts_of_windows_that_are_no_multiple_of_their_slide(spark):
    times = [0, 20, 50, 70, 95, 130]
    changes = changes_of(spark, [("ab"[i % 2], "s", at(0, t // 60, t % 60)) for i, t in enumerate(times)])
    got = windows.running_distinct(changes, "server_name", "user", "record_ts", "90 seconds", "1 minute",
                                   order=["record_ts", "partition", "offset"]).collect()
    base = int(at(0).timestamp())
    want = {(t, start): len({i % 2 for i, u in enumerate(times) if start <= u <= t})
            for t in times for start in range(-60, 180, 60) if start <= t < start + 90}
    assert {(times[r["offset"]], int(r["window_start"].timestamp()) - base): r["users"] for r in got} == want
    assert all((r["window_end"] - r["window_start"]).seconds == 90 for r in got)


def test_interval_grid_has_no_gaps(spark):
    df = spark.createDataFrame([(at(0, 0, 3),), (at(0, 1, 1),), (at(0, 0, 59),)], "ts TIMESTAMP")
    grid = windows.interval_grid(df, "ts", 10).orderBy("interval_start").collect()
    assert len(grid) == 7
    assert grid[0]["interval_start"].replace(tzinfo=None).isoformat() == "2024-01-01T00:00:00"
    assert all(a["interval_end"] == b["interval_start"] for a, b in zip(grid, grid[1:]))


def test_sessions_split_only_on_gaps_over_the_limit(spark):
    import datetime

    base = at(0)
    times = [base, base + datetime.timedelta(minutes=30), base + datetime.timedelta(minutes=60, microseconds=1),
             base + datetime.timedelta(minutes=60, seconds=30)]
    df = spark.createDataFrame([("s", "u", t) for t in times] + [("s", "v", base)], "server STRING, user STRING, ts TIMESTAMP")
    got = sorted((r["user"], r["session_start"], r["session_end"], r["records"])
                 for r in windows.sessions(df, ["server", "user"], "ts", 1800).collect())
    assert [(u, n) for u, _, _, n in got] == [("u", 2), ("u", 2), ("v", 1)]
    assert got[0][2].timestamp() == times[1].timestamp() and got[1][1].timestamp() == times[2].timestamp()
