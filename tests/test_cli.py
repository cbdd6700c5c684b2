"""The command line lists and runs the named queries."""

from feedline.__main__ import main
from feedline.plans.registry import QUERIES


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == len(QUERIES) and all(": " in line for line in printed)


def test_run_writes_the_result(spark, sf001, scratch):
    out = f"{scratch}/ticks"
    assert main(["run", "tick_intervals", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_stream_job_runs_once_over_a_dump(spark, sf001, scratch):
    import os

    src = os.path.join(sf001, "change_log.parquet")
    assert main(["stream", "topic_to_table", src, f"{scratch}/table", f"{scratch}/chk",
                 "--rejects", f"{scratch}/rejects"]) == 0
    from feedline.plans import changes, stored
    from feedline.schemas import ARRIVAL
    from feedline.sinks import tables

    got = tables.read_latest(spark, f"{scratch}/table", "id", ARRIVAL).count()
    assert got == stored.keyed_upsert_sink(spark, sf001).count()
    assert spark.read.parquet(f"{scratch}/rejects").count() == changes.reject_malformed(spark, sf001).count()
