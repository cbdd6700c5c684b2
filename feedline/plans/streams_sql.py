"""Reference SQL (DuckDB dialect) for the topic-scan, feed and number queries in ``feedline.plans.streams``."""

TOPIC_SCAN_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp" AS record_ts, timestampType
FROM change_log
"""

# Payload of a frame: its 'data:' lines (CR stripped), prefix and one optional blank removed, joined by newline.
_DATA_LINES = r"""list_filter(list_transform(string_split(frame, chr(10)), lambda x: regexp_replace(x, '\r$', '')),
                              lambda x: starts_with(x, 'data:'))"""

EVENT_FEED_INGEST_SQL = f"""
SELECT frame_id, capture, received_at,
       array_to_string(list_transform({_DATA_LINES}, lambda x: regexp_replace(x, '^data: ?', '')), chr(10)) AS payload
FROM change_frames
WHERE len({_DATA_LINES}) > 0
"""

# A value is a 32-bit integer when it is an optional sign and ASCII digits within range.
_NUMBERS = r"""
numbers AS (
  SELECT "partition", "offset", decode(key) AS key, decode(value) AS t,
         CASE WHEN regexp_full_match(decode(value), '[+-]?[0-9]+')
              THEN TRY_CAST(TRY_CAST(decode(value) AS HUGEINT) AS INTEGER) END AS n
  FROM number_log
)
"""

MULTIPLY_NUMBERS_SQL = f"""
WITH {_NUMBERS}
SELECT "partition", "offset", key,
       ((((n::BIGINT * 10) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648)::VARCHAR AS value,
       'multiplied-random-numbers' AS topic
FROM numbers WHERE n IS NOT NULL
"""

NUMBER_REJECTS_SQL = f"""
WITH {_NUMBERS}
SELECT "partition", "offset", key, t AS value,
       CASE WHEN t IS NULL THEN 'null'
            WHEN NOT regexp_full_match(t, '[+-]?[0-9]+') THEN 'not_integer'
            ELSE 'out_of_range' END AS reason
FROM numbers WHERE n IS NULL
"""

DEDUPLICATE_TOPIC_SQL = """
SELECT decode(key) AS key, decode(value) AS value, record_ts
FROM (SELECT DISTINCT key, value, "timestamp" AS record_ts FROM change_log)
"""
