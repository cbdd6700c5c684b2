"""Latest write per key, expiry, live counts and the keyed-table writer."""

import datetime
import random

from pyspark.sql import functions as F

from builders import at, change_json, envelope
from feedline.operators import latest, records
from feedline.operators.history import versions
from feedline.plans import stored
from feedline.schemas import ARRIVAL
from feedline.session import shared_dir
from feedline.sinks import tables

# Writes of the upsert and expiry example: time, id, payload time, title.
WRITES = [(at(0, 0), 1, 200, "first"), (at(0, 10), 2, 300, "other"), (at(0, 30), 1, 100, "second"),
          (at(0, 40), 1, None, "dropped")]


def table_writes(spark):
    env = envelope(spark, [("u", change_json("u", id_=i, ts=ts, title=title), 0, n, t)
                           for n, (t, i, ts, title) in enumerate(WRITES)])
    return records.table_row(records.storable(records.decoded(records.decode_topic(env))))


def test_last_write_wins_regardless_of_payload_time(spark):
    rows = latest.latest_per_key(table_writes(spark), "id", ARRIVAL).collect()
    assert sorted((r["id"], r["title"]) for r in rows) == [("1", "second"), ("2", "other")]


def test_expiry(spark, scratch):
    env = envelope(spark, [("u", change_json("u", id_=i, ts=ts, title=title), 0, n, t)
                           for n, (t, i, ts, title) in enumerate(WRITES)])
    kv = records.kv_record(records.storable(records.decoded(records.decode_topic(env))))
    ttl = latest.with_expiry(kv, "record_ts", 3600)

    def live(as_of):
        upto = ttl.filter(F.col("record_ts") <= F.lit(as_of))
        return sorted(r["id"] for r in latest.live_at(latest.latest_per_key(upto, "id", ARRIVAL), F.lit(as_of)).collect())

    assert live(at(1, 5)) == [1, 2]
    assert live(at(1, 10)) == [1]
    assert live(at(1, 30)) == []


def test_replaying_a_batch_changes_nothing(spark, scratch):
    rows = table_writes(spark)
    tables.write_batch(rows, scratch, 0, "id", ARRIVAL)
    first = sorted(tables.read_latest(spark, scratch, "id", ARRIVAL).collect())
    tables.write_batch(rows, scratch, 0, "id", ARRIVAL)
    tables.write_batch(rows.filter(F.col("id") == "2"), scratch, 1, "id", ARRIVAL)
    assert sorted(tables.read_latest(spark, scratch, "id", ARRIVAL).collect()) == first


def test_a_table_of_one_batch_is_read_without_reducing_it_again(spark, scratch):
    moved = lambda: "Exchange" in tables.read_latest(spark, scratch, "id", ["at"])._jdf.queryExecution().executedPlan().toString()
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", None), ("a", 3), ("b", 4)], "id string, at long")
    tables.write_batch(rows, scratch, 0, "id", ["at"])
    current = lambda: {tuple(r) for r in tables.read_latest(spark, scratch, "id", ["at"]).collect()}
    assert not moved() and current() == {(None, 2), ("a", 3), ("b", 4)}
    tables.write_batch(rows.filter("id = 'b'").withColumn("at", F.lit(9).cast("long")), scratch, 1, "id", ["at"])
    assert moved() and current() == {(None, 2), ("a", 3), ("b", 9)}
    tables.compact(spark, scratch, "id", ["at"])
    assert not moved() and current() == {(None, 2), ("a", 3), ("b", 9)}


def test_arrivals_are_kept_from_the_same_reduction(spark, scratch, monkeypatch):
    reduced, reduce = [], tables.latest_per_key
    monkeypatch.setattr(tables, "latest_per_key", lambda *given: reduced.append(given) or reduce(*given))
    put = tables.parquet_writer(f"{scratch}/table", "id", ["at"], compact_every=2, arrivals=f"{scratch}/newest")
    put(spark.createDataFrame([("a", 1, "x"), ("a", 5, "y"), (None, 2, "z")], "id string, at long, value string"), 0)
    assert len(reduced) == 1
    put(spark.createDataFrame([("a", 3, "late"), ("b", 4, None)], "id string, at long, value string"), 1)
    rows = lambda name: {tuple(r) for r in tables.read_latest(spark, f"{scratch}/{name}", "id", ["at"]).collect()}
    assert rows("table") == {("a", 5, "y"), ("b", 4, None), (None, 2, "z")}
    assert rows("newest") == {("a", 5), ("b", 4), (None, 2)}


def test_live_counts_match_brute_force(spark):
    rnd = random.Random(5)
    base = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    writes = [(rnd.randrange(30), base + datetime.timedelta(seconds=rnd.randrange(4 * 3600))) for _ in range(200)]
    writes += [(99, base + datetime.timedelta(minutes=10)), (99, base + datetime.timedelta(minutes=70))]
    df = spark.createDataFrame(writes, "id BIGINT, record_ts TIMESTAMP")
    got = {r["minute"].timestamp(): r["live"] for r in
           latest.live_counts_per_minute(df, "id", "record_ts", 3600).collect()}
    lo = min(t for _, t in writes).timestamp() // 60 * 60
    hi = max(t for _, t in writes).timestamp() // 60 * 60
    assert sorted(got) == [lo + 60 * k for k in range(int((hi - lo) // 60) + 1)]
    for m, n in got.items():
        want = len({i for i, t in writes if m - 3600 < t.timestamp() <= m})
        assert n == want, m


def stored_files(spark, path):
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{path}/_base/versions")
    return {r.path for r in listing.select("path").collect()}


def test_compaction_keeps_rows_and_rewrites_touched_buckets_only(spark, scratch):
    rnd, want = random.Random(3), {}

    def upsert(batch, keys):
        # Some writes arrive after later ones of the same key.
        rows = [(str(k), batch * 100 + rnd.randrange(-150, 100), rnd.randrange(9)) for k in keys]
        for key, at_, value in rows:
            want[key] = max(want.get(key, (-10**9, 0)), (at_, value))
        tables.parquet_writer(scratch, "id", ["at", "value"], compact_every=4)(spark.createDataFrame(rows, "id string, at long, value long"), batch)

    def current():
        return {r.id: (r.at, r.value) for r in tables.read_latest(spark, scratch, "id", ["at", "value"]).collect()}

    for batch in range(4):
        upsert(batch, [rnd.randrange(400) for _ in range(300)])
        assert current() == want
    before = stored_files(spark, scratch)
    reader = tables.read_latest(spark, scratch, "id", ["at", "value"])
    upsert(4, [7])
    assert tables.compact(spark, scratch, "id", ["at", "value"]) == 1 and current() == want
    assert reader.count() == len(want), "readers of the version before go on"
    assert before < stored_files(spark, scratch)
    files = stored_files(spark, scratch)
    assert tables.compact(spark, scratch, "id", ["at", "value"]) == 0 and stored_files(spark, scratch) == files
    for batch in range(5, 12):
        upsert(batch, [rnd.randrange(400) for _ in range(40)])
    assert current() == want
    assert len(tables.read_latest(spark, scratch, "id", ["at", "value"]).inputFiles()) <= tables.BUCKETS, "batches are in the base"


def test_compaction_drops_rows_for_good(spark, scratch):
    rows = spark.range(100).select(F.col("id").cast("string").alias("id"), F.col("id").alias("at"))
    tables.write_batch(rows, scratch, 0, "id", ["at"])
    old = lambda limit: tables.compact(spark, scratch, "id", ["at"], drop=F.col("at") < limit)
    assert old(50) > 0 and old(50) == 0
    assert tables.read_latest(spark, scratch, "id", ["at"]).agg(F.min("at"), F.count("*")).first()[:] == (50, 50)
    assert old(200) > 0 and old(200) == 0
    assert tables.read_latest(spark, scratch, "id", ["at"]).count() == 0
    tables.write_batch(rows.limit(3), scratch, 1, "id", ["at"])
    assert tables.read_latest(spark, scratch, "id", ["at"]).count() == 3


def test_first_compaction_writes_no_bucket_when_all_rows_are_dropped(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "id string, at long")
    tables.write_batch(rows, scratch, 0, "id", ["at"])
    assert tables.compact(spark, scratch, "id", ["at"], drop=F.col("at") < 9) == 0
    assert tables.read_latest(spark, scratch, "id", ["at"]).count() == 0
    tables.write_batch(rows, scratch, 1, "id", ["at"])
    assert tables.compact(spark, scratch, "id", ["at"], drop=F.col("at") < 3) == 1
    assert [tuple(r) for r in tables.read_latest(spark, scratch, "id", ["at"]).collect()] == [(None, 3)]


def test_declared_table_is_filled_by_the_job_and_kept(spark, sf001):
    rows = stored.topic_to_table(spark, sf001).count()
    assert spark.table("wikipedia.changes").count() == rows and len(spark.table("wikipedia.changes").columns) == 6
    files = spark.table("wikipedia.changes").inputFiles()
    stored.topic_to_table(spark, sf001)
    stored.create_changes_table(spark, sf001)
    assert spark.table("wikipedia.changes").inputFiles() == files, "a second call writes nothing"
    spark.sql("DROP TABLE wikipedia.changes")


def test_compacting_the_expiring_table_twice_changes_nothing(spark, sf001):
    home = f"{shared_dir(spark)}/feedline/topic_to_ttl_table"
    files = lambda: {r.path for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(home).select("path").collect()}
    before = sorted(stored.topic_to_ttl_table(spark, sf001).collect())
    first = sorted(stored.compact_expiring_table(spark, sf001).collect())
    there = files()
    assert sorted(stored.topic_to_ttl_table(spark, sf001).collect()) == before
    assert sorted(stored.compact_expiring_table(spark, sf001).collect()) == first and files() == there
    assert sum(r.live for r in first) == len(before)


def test_versions_of_a_key_written_all_the_time(spark):
    rnd = random.Random(8)
    rows = [(k, None if i == 0 and k != "b" else rnd.randrange(0, 600), i, rnd.choice(["x", "x", "y", None])) for k in "abc" for i in range(300 if k == "a" else 9)]
    data = spark.createDataFrame(rows, "k string, s long, n long, v string").select("k", F.timestamp_seconds("s").alias("t"), "n", "v")
    want = []
    for key in "abc":
        kept = []
        for _, s, n, v in sorted((r for r in rows if r[0] == key), key=lambda r: (-1 if r[1] is None else r[1], r[2])):
            if not kept or kept[-1][1] != v:
                kept.append((s, v))
        want += [(key, i + 1, v, s, kept[i + 1][0] if i + 1 < len(kept) else None) for i, (s, v) in enumerate(kept)]
    got = versions(data, "k", "t", ["t", "n"], ["v"]).select("k", "version", "v", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
