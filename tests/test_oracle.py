"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from oracle import assert_same
from feedline.plans import changes, changes_sql, downloads, downloads_sql, stored, streams, streams_sql

BATCH = [(changes, changes_sql, n) for n in [
    "decode_changes", "reject_malformed", "filter_has_timestamp", "filter_storable", "rekey_by_server",
    "project_table_row", "project_kv_record", "topic_inspect", "distinct_user_sets", "distinct_user_counts",
    "hopping_distinct_users", "tumbling_distinct_users", "window_changelog", "tick_intervals",
    "ttl_live_counts", "table_select",
    "reject_rates", "bot_share", "server_user_churn", "session_lengths", "busiest_titles", "edit_bursts", "record_lateness"]]
STREAMED = [(streams, changes_sql, n) for n in [
    "change_statistics", "interval_report"]]
STORED = [(stored, changes_sql, n) for n in [
    "keyed_upsert_sink", "ttl_upsert_sink", "merge_into_table", "topic_to_table", "topic_to_ttl_table", "compact_expiring_table",
    "changes_table_history"]]
OTHER = [(streams, streams_sql, n) for n in ["topic_scan", "event_feed_ingest", "multiply_numbers", "number_rejects", "deduplicate_topic"]]
OTHER += [(downloads, downloads_sql, n) for n in ["incremental_ingest", "manifest_ingest"]]


@pytest.mark.parametrize("module,sql,name", BATCH + STREAMED + STORED + OTHER, ids=lambda x: x if isinstance(x, str) else "")
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, module, sql, name, folder):
    data_dir = os.path.join(data_root, folder)
    df = getattr(module, name)(spark, data_dir)
    assert_same(df, getattr(sql, name.upper() + "_SQL"), data_dir)


ZONED = [(changes, changes_sql, n) for n in [
    "hopping_distinct_users", "tumbling_distinct_users", "tick_intervals", "ttl_live_counts", "reject_rates",
    "server_user_churn", "session_lengths", "busiest_titles", "edit_bursts"]] + [(streams, changes_sql, n) for n in ["change_statistics", "interval_report"]] + [
    (stored, changes_sql, n) for n in ["topic_to_ttl_table", "compact_expiring_table"]]


@pytest.mark.parametrize("module,sql,name", ZONED, ids=lambda x: x if isinstance(x, str) else "")
def test_results_do_not_depend_on_session_zone(spark, data_root, module, sql, name):
    data_dir = os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        df = getattr(module, name)(spark, data_dir)
        assert_same(df, getattr(sql, name.upper() + "_SQL"), data_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
