"""Every named query of the library by name, for the command line and for callers that pick queries at run time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedline.plans import changes, downloads, stored, streams, weather_reports

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: getattr(module, name)
    for module, names in [
        (changes, ["decode_changes", "reject_malformed", "encode_changes", "filter_has_timestamp",
                   "filter_storable", "rekey_by_server", "project_table_row", "project_kv_record", "topic_inspect",
                   "distinct_user_sets", "distinct_user_counts", "hopping_distinct_users",
                   "approx_hopping_distinct_users", "tumbling_distinct_users", "window_changelog", "tick_intervals",
                   "ttl_live_counts", "table_select", "reject_rates", "bot_share", "server_user_churn", "session_lengths",
                   "busiest_titles", "edit_bursts", "record_lateness"]),
        (streams, ["topic_scan", "deduplicate_topic", "event_feed_ingest", "feed_to_topic", "feed_rejects", "multiply_numbers",
                   "number_rejects", "keyed_number_source", "change_statistics", "late_data_window",
                   "interval_report"]),
        (stored, ["keyed_upsert_sink", "create_changes_table", "topic_to_table", "merge_into_table", "changes_table_history",
                  "ttl_upsert_sink", "topic_to_ttl_table", "compact_expiring_table"]),
        (downloads, ["zip_archive_scan", "movielens_ratings", "movielens_movies", "movielens_users",
                     "movielens_tags", "movie_rating_stats", "movie_recommendations", "weather_by_year",
                     "weather_stations", "weather_inventory", "weather_with_stations", "station_yearly_extremes",
                     "openflights_airports", "openflights_airlines", "openflights_routes", "routes_with_airports",
                     "airport_pagerank", "airport_components", "incremental_ingest", "manifest_ingest", "refresh_landed_tables"]),
        (weather_reports, ["temperature_anomalies", "weather_coverage"]),
    ]
    for name in names
}
