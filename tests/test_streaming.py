"""Streaming jobs: several micro-batches equal one batch, restarts resume, late records follow the watermark."""

import os

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import at, change_json, envelope
from feedline.operators import latest
from feedline.plans import changes as batch
from feedline.plans import streams
from feedline.schemas import ARRIVAL
from feedline.sinks import tables
from feedline.streaming import jobs


def split_topic(spark, data_dir, folder, parts=3):
    """Write the change topic dump as several files, in arrival order, so a stream reads it in batches."""
    env = spark.read.parquet(os.path.join(data_dir, "change_log.parquet"))
    bucket = F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset"))
    tagged = env.withColumn("_part", bucket)
    for i in range(1, parts + 1):
        tagged.filter(F.col("_part") == i).drop("_part").write.parquet(f"{folder}/part{i}")
    return folder


def test_micro_batches_equal_one_batch(spark, sf001, scratch):
    src = split_topic(spark, sf001, f"{scratch}/topic")
    opts = {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"}
    jobs.run(jobs.topic_to_table(spark, src, f"{scratch}/table", f"{scratch}/c1", **opts))
    got = tables.read_latest(spark, f"{scratch}/table", "id", ARRIVAL).drop(*ARRIVAL)
    want = latest.latest_per_key(batch._table_writes(spark, sf001), "id", ARRIVAL).drop(*ARRIVAL)
    assert spark.read.parquet(f"{scratch}/table").select("batch_id").distinct().count() == 3
    assert sorted(got.collect()) == sorted(want.collect())

    jobs.run(jobs.change_statistics(spark, src, f"{scratch}/stats", f"{scratch}/c2", **opts))
    stats = jobs.latest_by_key(spark, f"{scratch}/stats")
    expected = batch.hopping_labels(batch.hopping_distinct_users(spark, sf001))
    assert sorted(stats.collect()) == sorted(expected.collect())


def test_interval_report_is_whole_after_closing(spark, sf001, scratch):
    src = split_topic(spark, sf001, f"{scratch}/topic")
    opts = {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"}
    out = f"{scratch}/report"
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        jobs.run(jobs.interval_report(spark, src, out, f"{scratch}/c", lateness="3 hours", **opts))
        streamed = jobs.read_report(spark, out)
        assert streamed is not None and streamed.count() > 0, "closed intervals are written while streaming"
        jobs.close_open_intervals(spark, f"{scratch}/c", out)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    lines = [r["value"] for r in spark.read.text(out).collect()]
    want = [r["value"] for r in batch.report_lines(batch.tumbling_distinct_users(spark, sf001)).collect()]
    assert len(lines) == len(set(lines))
    assert sorted(lines) == sorted(want)


def test_no_state_entry_grows_with_the_users_of_a_server(spark, scratch):
    rows = [(f"u{i % 300}", change_json(f"u{i % 300}", "busy"), 0, i, at(0, 0, i % 60)) for i in range(900)]
    envelope(spark, rows).write.parquet(f"{scratch}/topic")
    jobs.run(jobs.window_updates(spark, f"{scratch}/topic", f"{scratch}/updates", f"{scratch}/c"))
    assert {(r.server_name, r.users) for r in jobs.open_windows(spark, f"{scratch}/c").collect()} == {("busy", 300)}
    for operator in spark.read.format("state-metadata").load(f"{scratch}/c").collect():
        state = spark.read.format("statestore").option("operatorId", operator.operatorId).load(f"{scratch}/c")
        assert state.select(F.max(F.length(F.to_json(F.struct("key", "value"))))).first()[0] < 300


def test_restart_resumes_from_checkpoint(spark, sf001, scratch):
    src = f"{scratch}/topic"
    env = spark.read.parquet(os.path.join(sf001, "change_log.parquet"))
    env.filter(F.col("partition") == 0).write.parquet(f"{src}/a")
    opts = {"recursiveFileLookup": "true"}
    jobs.run(jobs.topic_to_table(spark, src, f"{scratch}/table", f"{scratch}/c", **opts))
    env.filter(F.col("partition") != 0).write.parquet(f"{src}/b")
    jobs.run(jobs.topic_to_table(spark, src, f"{scratch}/table", f"{scratch}/c", **opts))
    assert spark.read.parquet(f"{scratch}/table").select("batch_id").distinct().count() == 2
    got = tables.read_latest(spark, f"{scratch}/table", "id", ARRIVAL).drop(*ARRIVAL)
    want = latest.latest_per_key(batch._table_writes(spark, sf001), "id", ARRIVAL).drop(*ARRIVAL)
    assert sorted(got.collect()) == sorted(want.collect())


def test_late_records_update_open_windows_only(spark, scratch):
    src = f"{scratch}/topic"
    runs = [[("a", at(0, 0, 30))], [("b", at(0, 10, 0))], [("c", at(0, 0, 40)), ("d", at(0, 7, 30))]]
    seen = []
    offset = 0
    for n, run in enumerate(runs):
        rows = []
        for user, ts in run:
            rows.append((user, change_json(user, "s"), 0, offset, ts))
            offset += 1
        envelope(spark, rows).write.parquet(f"{src}/run{n}")
        jobs.run(jobs.window_updates(spark, src, f"{scratch}/updates", f"{scratch}/c", lateness="1 minute",
                                     recursiveFileLookup="true"))
        updates = spark.read.parquet(f"{scratch}/updates")
        new = updates.filter(~F.col("update_batch").isin(seen)) if seen else updates
        seen = [r[0] for r in updates.select("update_batch").distinct().collect()]
        got = sorted((int((r["window_start"].timestamp() - at(0).timestamp()) // 60), r["users"]) for r in new.collect())
        if n == 0:
            assert got == [(-4, 1), (-3, 1), (-2, 1), (-1, 1), (0, 1)]
        elif n == 1:
            assert got == [(6, 1), (7, 1), (8, 1), (9, 1), (10, 1)]
        else:
            assert got == [(5, 1), (6, 2), (7, 2)]


def test_feed_job_resumes_and_fails_on_write_errors(spark, sf001, scratch):
    frames = spark.read.parquet(os.path.join(sf001, "change_frames.parquet"))
    src = f"{scratch}/frames"
    frames.filter(F.col("frame_id") % 2 == 0).write.parquet(f"{src}/a")
    opts = dict(partitions=None)
    jobs.run(jobs.feed_to_topic(spark, src + "/*", f"{scratch}/topic", f"{scratch}/rejects", f"{scratch}/c", **opts))
    frames.filter(F.col("frame_id") % 2 == 1).write.parquet(f"{src}/b")
    jobs.run(jobs.feed_to_topic(spark, src + "/*", f"{scratch}/topic", f"{scratch}/rejects", f"{scratch}/c", **opts))
    published = spark.read.parquet(f"{scratch}/topic")
    rejected = spark.read.parquet(f"{scratch}/rejects")
    assert published.select("batch_id").distinct().count() == 2
    ids = [r[0] for r in published.select("frame_id").union(rejected.select("frame_id")).collect()]
    assert len(ids) == len(set(ids))
    assert len(ids) == streams.event_feed_ingest(spark, sf001).count()

    def broken(rows, batch_id):
        raise OSError("sink unavailable")

    frames.limit(5).write.parquet(f"{scratch}/more")
    with pytest.raises(Exception):
        jobs.run(jobs.feed_to_topic(spark, f"{scratch}/more", f"{scratch}/t2", f"{scratch}/r2", f"{scratch}/c2",
                                    writer=broken))


def test_decoded_table_equals_batch_decode(spark, sf001, scratch):
    src = split_topic(spark, sf001, f"{scratch}/topic")
    jobs.run(jobs.decode_to_table(spark, src, f"{scratch}/changes", f"{scratch}/rejects", f"{scratch}/c",
                                  maxFilesPerTrigger="1", recursiveFileLookup="true"))
    got = spark.read.parquet(f"{scratch}/changes").drop("batch_id")
    want = batch.changes(spark, sf001)
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())
    rejected = spark.read.parquet(f"{scratch}/rejects").drop("batch_id")
    assert sorted(rejected.collect()) == sorted(batch.reject_malformed(spark, sf001).select(*rejected.columns).collect())


def test_no_copy_passes_after_a_restart_or_a_replay(spark, scratch):
    # Records made up for the test; the last ones come two days late.
    first = [("a", "1", 0, 0, at(0)), ("a", "1", 1, 7, at(0)), (None, "1", 0, 1, at(0)), ("a", None, 0, 2, at(0)), ("a", "1", 0, 3, at(1))]
    second = [("a", "1", 0, 4, at(0)), ("a", "1 ", 0, 5, at(0)), ("z", "9", 0, 6, at(5, day=3))]
    third = [("a", "1", 0, 8, at(0)), ("late", "new", 0, 9, at(0)), (None, "1", 0, 10, at(0)), ("", "1", 0, 11, at(0))]
    published, failures = {}, [1]

    def publish(rows, batch_id):
        published[batch_id] = [
            (*(None if x is None else bytes(x).decode() for x in (r.key, r.value)), r.record_ts) for r in rows.collect()]
        if batch_id == 1 and failures:  # the batch is read again after this
            failures.pop()
            raise OSError("sink unavailable")

    def go():
        jobs.run(jobs.deduplicate_topic(spark, f"{scratch}/t", "", f"{scratch}/seen", f"{scratch}/c", writer=publish, recursiveFileLookup="true"))

    for n, rows in enumerate((first, second, third)):
        envelope(spark, rows).coalesce(1).write.parquet(f"{scratch}/t/{n}")
        if n == 1:
            with pytest.raises(Exception):
                go()
        go()
    got = sorted(((k, v, t.timestamp()) for rows in published.values() for k, v, t in rows), key=str)
    assert got == sorted({(k, v, t.timestamp()) for k, v, _, _, t in first + second + third}, key=str)
