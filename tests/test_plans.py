"""Physical plans: work stays in the JVM, scans read only what they need, aggregation combines map-side."""

import re

import pytest

from feedline.plans import changes, downloads, stored, streams
from feedline.sources.archives import zip_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["decode_changes", "reject_malformed", "hopping_distinct_users",
                                  "tumbling_distinct_users", "window_changelog", "ttl_live_counts",
                                  "distinct_user_sets"])
def test_change_queries_run_without_python(spark, sf001, name):
    plan = plan_of(getattr(changes, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["keyed_upsert_sink", "merge_into_table", "compact_expiring_table"])
def test_stored_tables_are_read_without_python(spark, sf001, name):
    plan = plan_of(getattr(stored, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["feed_rejects", "number_rejects", "event_feed_ingest"])
def test_feed_and_number_queries_run_without_python(spark, sf001, name):
    plan = plan_of(getattr(streams, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_hopping_scan_is_pruned_and_filtered(spark, sf001):
    df = changes.hopping_distinct_users(spark, sf001)
    plan = plan_of(df)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(f.split(":")[0] for f in s.split(",")) == {"value", "timestamp"} for s in schemas)
    assert "IsNotNull(timestamp)" in plan


def test_distinct_counts_combine_before_the_shuffle(spark, sf001):
    plan = plan_of(changes.hopping_distinct_users(spark, sf001))
    # Partial and final aggregate for each of the two stages: (server, window, user), then (server, window).
    assert plan.count("HashAggregate") >= 4


def test_only_archive_expansion_runs_python(spark, sf001):
    plan = plan_of(downloads.zip_archive_scan(spark, sf001))
    assert "Scan parquet" in plan
    assert "MapInPandas" in plan_of(zip_lines(downloads._files(spark, sf001)))
    assert not any(node in plan_of(downloads.openflights_routes(spark, sf001)) for node in PYTHON_NODES)
