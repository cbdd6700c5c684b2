"""Reference SQL (DuckDB dialect) for the change-topic queries, used by the tests as an independent check.

Each constant states, over tables registered as views under their own names,
what the query of the same name in ``feedline.plans`` returns. The
decoding rules are restated with DuckDB's JSON functions rather than shared
with the Spark code.
"""

# Every change_log record with its decoded fields, validity, reason and failing field.
CHANGE_RECORDS_SQL = r"""
WITH raw AS (
  SELECT "partition", "offset", "timestamp" AS record_ts, decode(value) AS t FROM change_log
), parsed AS (
  SELECT *, CASE WHEN json_valid(t) THEN t END AS v FROM raw
), objects AS (
  SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS o FROM parsed
), typed AS (
  SELECT *, o IS NOT NULL AS is_obj FROM objects
), kinds AS (
  SELECT *,
    CASE WHEN is_obj THEN coalesce(json_type(o, '$.bot'), 'NULL') END AS k_bot,
    CASE WHEN is_obj THEN coalesce(json_type(o, '$.id'), 'NULL') END AS k_id,
    CASE WHEN is_obj THEN coalesce(json_type(o, '$.server_name'), 'NULL') END AS k_server_name,
    CASE WHEN is_obj THEN coalesce(json_type(o, '$.timestamp'), 'NULL') END AS k_timestamp,
    CASE WHEN is_obj THEN coalesce(json_type(o, '$.title'), 'NULL') END AS k_title,
    CASE WHEN is_obj THEN coalesce(json_type(o, '$.user'), 'NULL') END AS k_user
  FROM typed
), reasons AS (
  SELECT *,
    CASE WHEN k_bot = 'NULL' THEN 'missing_field' WHEN k_bot <> 'BOOLEAN' THEN 'wrong_type' END AS r_bot,
    CASE WHEN k_id NOT IN ('NULL', 'BIGINT', 'UBIGINT')
           OR (k_id = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.id') AS BIGINT) IS NULL)
         THEN 'wrong_type' END AS r_id,
    CASE WHEN k_server_name = 'NULL' THEN 'missing_field' WHEN k_server_name <> 'VARCHAR' THEN 'wrong_type' END AS r_server_name,
    CASE WHEN k_timestamp NOT IN ('NULL', 'BIGINT', 'UBIGINT')
           OR (k_timestamp = 'UBIGINT' AND TRY_CAST(json_extract_string(o, '$.timestamp') AS BIGINT) IS NULL)
         THEN 'wrong_type' END AS r_timestamp,
    CASE WHEN k_title = 'NULL' THEN 'missing_field' WHEN k_title <> 'VARCHAR' THEN 'wrong_type' END AS r_title,
    CASE WHEN k_user = 'NULL' THEN 'missing_field' WHEN k_user <> 'VARCHAR' THEN 'wrong_type' END AS r_user
  FROM kinds
), decided AS (
  SELECT *,
    CASE WHEN t IS NULL THEN 'null' WHEN NOT is_obj THEN 'not_object'
         ELSE coalesce(r_bot, r_id, r_server_name, r_timestamp, r_title, r_user) END AS reason,
    CASE WHEN is_obj THEN
      CASE WHEN r_bot IS NOT NULL THEN 'bot' WHEN r_id IS NOT NULL THEN 'id'
           WHEN r_server_name IS NOT NULL THEN 'server_name' WHEN r_timestamp IS NOT NULL THEN 'timestamp'
           WHEN r_title IS NOT NULL THEN 'title' WHEN r_user IS NOT NULL THEN 'user' END
    END AS field
  FROM reasons
)
SELECT "partition", "offset", record_ts, t AS text, reason, field, reason IS NULL AS valid,
  CASE WHEN reason IS NULL THEN json_extract(o, '$.bot')::BOOLEAN END AS bot,
  CASE WHEN reason IS NULL THEN json_extract(o, '$.id')::BIGINT END AS id,
  CASE WHEN reason IS NULL THEN json_extract_string(o, '$.server_name') END AS server_name,
  CASE WHEN reason IS NULL THEN json_extract(o, '$.timestamp')::BIGINT END AS "timestamp",
  CASE WHEN reason IS NULL THEN json_extract_string(o, '$.title') END AS title,
  CASE WHEN reason IS NULL THEN json_extract_string(o, '$.user') END AS "user"
FROM decided
"""

_CHANGES = f"changes AS (SELECT * FROM ({CHANGE_RECORDS_SQL}) WHERE valid)"

DECODE_CHANGES_SQL = f"""
SELECT "partition", "offset", record_ts, valid, bot, id, server_name, "timestamp", title, "user"
FROM ({CHANGE_RECORDS_SQL})
"""

REJECT_MALFORMED_SQL = f"""
SELECT "partition", "offset", record_ts, text AS value, reason, field
FROM ({CHANGE_RECORDS_SQL}) WHERE NOT valid
"""

FILTER_HAS_TIMESTAMP_SQL = f"""
WITH {_CHANGES}
SELECT "partition", "offset", record_ts, bot, id, server_name, "timestamp", title, "user"
FROM changes WHERE "timestamp" IS NOT NULL
"""

FILTER_STORABLE_SQL = f"""
WITH {_CHANGES}
SELECT "partition", "offset", record_ts, bot, id, server_name, "timestamp", title, "user"
FROM changes WHERE "timestamp" IS NOT NULL AND id IS NOT NULL
"""

REKEY_BY_SERVER_SQL = f"""
WITH {_CHANGES}
SELECT "partition", "offset", server_name AS key, text AS value FROM changes
"""

PROJECT_TABLE_ROW_SQL = f"""
WITH {_CHANGES}
SELECT "partition", "offset", record_ts, id::VARCHAR AS id, to_timestamp("timestamp") AS "timestamp",
       "user", server_name, bot::VARCHAR AS bot, title
FROM changes WHERE "timestamp" IS NOT NULL AND id IS NOT NULL
"""

PROJECT_KV_RECORD_SQL = f"""
WITH {_CHANGES}
SELECT "partition", "offset", record_ts, 'wikipedia' AS namespace, 'changes' AS set_name, id,
       "user", server_name, title, bot, "timestamp"
FROM changes WHERE "timestamp" IS NOT NULL AND id IS NOT NULL
"""

TOPIC_INSPECT_SQL = r"""
SELECT "partition", "offset",
  'Topic ' || topic || '[' || "partition" || '], offset: ' || "offset" || ', key: ' || coalesce(decode(key), '')
  || ', payload: ' || coalesce(octet_length(value), -1) || ' bytes: ' || coalesce(decode(value), '') AS line
FROM change_log
"""

DISTINCT_USER_SETS_SQL = f"""
WITH {_CHANGES}
SELECT server_name, list_sort(list(DISTINCT "user")) AS users FROM changes GROUP BY server_name
"""

DISTINCT_USER_COUNTS_SQL = f"""
WITH {_CHANGES}
SELECT server_name, count(DISTINCT "user") AS users, count(*) AS records FROM changes GROUP BY server_name
"""

# Window starts of a record: the five whole minutes whose 5-minute window holds its record time.
_HOPPING = f"""
{_CHANGES}, hopped AS (
  SELECT c.*, to_timestamp(((epoch_us(record_ts) // 60000000) - k) * 60) AS window_start
  FROM changes c, range(5) AS r(k)
)
"""

HOPPING_DISTINCT_USERS_SQL = f"""
WITH {_HOPPING}
SELECT server_name, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(DISTINCT "user") AS users
FROM hopped GROUP BY server_name, window_start
"""

TUMBLING_DISTINCT_USERS_SQL = f"""
WITH {_CHANGES}
SELECT server_name, to_timestamp((epoch_us(record_ts) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(record_ts) // 10000000) * 10 + 10) AS window_end, count(DISTINCT "user") AS users
FROM changes WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

INTERVAL_REPORT_SQL = f"""
WITH {_CHANGES}, counted AS (
  SELECT server_name, (epoch_us(record_ts) // 10000000) * 10 AS s, count(DISTINCT "user") AS users
  FROM changes WHERE "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT strftime(make_timestamp(s * 1000000), '%Y-%m-%dT%H:%M:%S') || ' -> '
       || strftime(make_timestamp((s + 10) * 1000000), '%Y-%m-%dT%H:%M:%S') || ' -> '
       || server_name || ' -> ' || users AS value
FROM counted
"""

CHANGE_STATISTICS_SQL = f"""
WITH {_CHANGES}, hopped AS (
  SELECT server_name, "user", ((epoch_us(record_ts) // 60000000) - k) * 60 AS s
  FROM changes, range(5) AS r(k)
), counted AS (
  SELECT server_name, s, count(DISTINCT "user") AS users FROM hopped GROUP BY ALL
)
SELECT server_name || ' : ' || strftime(make_timestamp(s * 1000000), '%Y-%m-%dT%H:%M:%SZ') || ' -> '
       || strftime(make_timestamp((s + 300) * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS key,
       users::VARCHAR AS value
FROM counted
"""

WINDOW_CHANGELOG_SQL = f"""
WITH {_HOPPING}, firsts AS (
  SELECT server_name, window_start, "user",
         min(struct_pack(r := record_ts, p := "partition", o := "offset")) AS f
  FROM hopped GROUP BY ALL
)
SELECT h."partition", h."offset", h.server_name, h.window_start, h.window_start + INTERVAL 5 MINUTE AS window_end,
  (SELECT count(*) FROM firsts f WHERE f.server_name = h.server_name AND f.window_start = h.window_start
     AND f.f <= struct_pack(r := h.record_ts, p := h."partition", o := h."offset")) AS users
FROM hopped h
"""

TICK_INTERVALS_SQL = r"""
WITH b AS (SELECT min(epoch_us("timestamp")) // 10000000 AS lo, max(epoch_us("timestamp")) // 10000000 AS hi
           FROM change_log)
SELECT to_timestamp(k * 10) AS interval_start, to_timestamp(k * 10 + 10) AS interval_end
FROM b, range(b.lo, b.hi + 1) AS r(k)
"""

_LATEST_WRITES = f"""
{_CHANGES}, writes AS (
  SELECT * FROM changes WHERE "timestamp" IS NOT NULL AND id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM writes
), latest AS (SELECT * FROM ranked WHERE rn = 1)
"""

TOPIC_TO_TABLE_SQL = f"""
WITH {_LATEST_WRITES}
SELECT id::VARCHAR AS id, to_timestamp("timestamp") AS "timestamp", "user", server_name, bot::VARCHAR AS bot, title
FROM latest
"""

KEYED_UPSERT_SINK_SQL = f"""
WITH {_LATEST_WRITES}
SELECT id::VARCHAR AS id, to_timestamp("timestamp") AS "timestamp", "user", server_name, bot::VARCHAR AS bot, title,
       record_ts, "partition", "offset"
FROM latest
"""

TTL_UPSERT_SINK_SQL = f"""
WITH {_LATEST_WRITES}
SELECT 'wikipedia' AS namespace, 'changes' AS set_name, id, "user", server_name, title, bot, "timestamp",
       record_ts + INTERVAL 3600 SECOND AS expires_at, record_ts, "partition", "offset"
FROM latest
"""

TOPIC_TO_TTL_TABLE_SQL = f"""
WITH {_CHANGES}, writes AS (
  SELECT * FROM changes WHERE "timestamp" IS NOT NULL AND id IS NOT NULL
    AND record_ts <= TIMESTAMPTZ '2024-03-04 06:00:00+00'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM writes
)
SELECT 'wikipedia' AS namespace, 'changes' AS set_name, id, "user", server_name, title, bot, "timestamp",
       record_ts + INTERVAL 3600 SECOND AS expires_at
FROM ranked WHERE rn = 1 AND record_ts + INTERVAL 3600 SECOND > TIMESTAMPTZ '2024-03-04 06:00:00+00'
"""

COMPACT_EXPIRING_TABLE_SQL = f"""
WITH {_CHANGES}, writes AS (
  SELECT id, record_ts, "partition", "offset" FROM changes WHERE "timestamp" IS NOT NULL AND id IS NOT NULL
    AND record_ts <= TIMESTAMPTZ '2024-03-04 06:00:00+00'
), judged AS (
  SELECT date_trunc('hour', record_ts) AS hour,
    row_number() OVER (PARTITION BY id ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) > 1 AS superseded,
    record_ts + INTERVAL 3600 SECOND <= TIMESTAMPTZ '2024-03-04 06:00:00+00' AS old
  FROM writes
)
SELECT hour, count(*) AS writes, count(*) FILTER (superseded) AS superseded,
       count(*) FILTER (NOT superseded AND old) AS expired, count(*) FILTER (NOT superseded AND NOT old) AS live
FROM judged GROUP BY hour
"""

CHANGES_TABLE_HISTORY_SQL = f"""
WITH {_CHANGES}, writes AS (
  SELECT id::VARCHAR AS id, to_timestamp("timestamp") AS "timestamp", "user", server_name, bot::VARCHAR AS bot, title,
         record_ts, "partition", "offset", 1 AS later
  FROM changes WHERE "timestamp" IS NOT NULL AND id IS NOT NULL
  UNION ALL
  SELECT id, "timestamp"::TIMESTAMPTZ, "user", server_name, bot, title, NULL, NULL, NULL, 0 FROM change_rows
), compared AS (
  SELECT *, row_number() OVER w AS place, lag({{'a': "timestamp", 'b': "user", 'c': server_name, 'd': bot, 'e': title}}) OVER w
            IS NOT DISTINCT FROM {{'a': "timestamp", 'b': "user", 'c': server_name, 'd': bot, 'e': title}} AS same
  FROM writes WINDOW w AS (PARTITION BY id ORDER BY later, record_ts, "partition", "offset")
)
SELECT id, row_number() OVER v AS version, "timestamp", "user", server_name, bot, title, record_ts AS valid_from,
       lead(record_ts) OVER v AS valid_to
FROM compared WHERE place = 1 OR NOT same
WINDOW v AS (PARTITION BY id ORDER BY later, record_ts, "partition", "offset")
"""

TTL_LIVE_COUNTS_SQL = f"""
WITH {_CHANGES}, writes AS (
  SELECT id, epoch_us(record_ts) AS t FROM changes WHERE "timestamp" IS NOT NULL AND id IS NOT NULL
), b AS (SELECT min(t) // 60000000 AS lo, max(t) // 60000000 AS hi FROM writes),
minutes AS (SELECT k * 60000000 AS m FROM b, range(b.lo, b.hi + 1) AS r(k))
SELECT to_timestamp(m // 1000000) AS minute,
       (SELECT count(DISTINCT id) FROM writes w WHERE w.t <= m AND w.t > m - 3600000000) AS live
FROM minutes
"""

TABLE_SELECT_SQL = """
SELECT id, "user", server_name, "timestamp" FROM change_rows
"""

MERGE_INTO_TABLE_SQL = f"""
WITH {_LATEST_WRITES}, topic AS (
  SELECT id::VARCHAR AS id, to_timestamp("timestamp") AS "timestamp", "user", server_name, bot::VARCHAR AS bot, title
  FROM latest
)
SELECT * FROM topic
UNION ALL
SELECT id, "timestamp", "user", server_name, bot, title FROM change_rows s
WHERE NOT EXISTS (SELECT 1 FROM topic t WHERE t.id = s.id)
"""

REJECT_RATES_SQL = f"""
SELECT to_timestamp((epoch_us(record_ts) // 3600000000) * 3600) AS hour, reason, field, count(*) AS records
FROM ({CHANGE_RECORDS_SQL}) WHERE NOT valid GROUP BY ALL
"""

BOT_SHARE_SQL = f"""
WITH {_HOPPING}
SELECT server_name, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS records,
       count(*) FILTER (WHERE bot) AS bot_records, count(DISTINCT "user") AS users,
       count(DISTINCT CASE WHEN bot THEN "user" END) AS bot_users
FROM hopped GROUP BY server_name, window_start
"""

SERVER_USER_CHURN_SQL = f"""
WITH {_CHANGES}, hourly AS (
  SELECT server_name, "user", to_timestamp((epoch_us(record_ts) // 3600000000) * 3600) AS hour FROM changes
), firsts AS (
  SELECT server_name, "user", min(hour) AS hour FROM hourly GROUP BY ALL
)
SELECT a.server_name, a.hour, count(DISTINCT a."user") AS users,
       count(DISTINCT CASE WHEN f.hour = a.hour THEN a."user" END) AS new_users,
       count(DISTINCT a."user") - count(DISTINCT CASE WHEN f.hour = a.hour THEN a."user" END) AS returning_users
FROM hourly a JOIN firsts f ON f.server_name = a.server_name AND f."user" = a."user"
GROUP BY a.server_name, a.hour
"""

SESSION_LENGTHS_SQL = f"""
WITH {_CHANGES}, marked AS (
  SELECT server_name, "user", record_ts,
         CASE WHEN lag(record_ts) OVER w IS NULL
                OR epoch_us(record_ts) - epoch_us(lag(record_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_session
  FROM changes WINDOW w AS (PARTITION BY server_name, "user" ORDER BY record_ts)
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY server_name, "user" ORDER BY record_ts
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM marked
)
SELECT server_name, "user", min(record_ts) AS session_start, max(record_ts) AS session_end, count(*) AS records
FROM numbered GROUP BY server_name, "user", session
"""

BUSIEST_TITLES_SQL = f"""
WITH {_CHANGES}, counted AS (
  SELECT server_name, to_timestamp((epoch_us(record_ts) // 3600000000) * 3600) AS hour, title,
         count(DISTINCT "user") AS editors
  FROM changes GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY server_name, hour ORDER BY editors DESC, title) AS rank FROM counted
)
SELECT server_name, hour, rank, title, editors FROM ranked WHERE rank <= 10
"""

EDIT_BURSTS_SQL = f"""
WITH {_CHANGES}, per_minute AS (
  SELECT server_name, epoch_us(record_ts) // 60000000 AS m, count(*) AS records FROM changes GROUP BY ALL
), scored AS (
  SELECT *, coalesce(sum(records) OVER (PARTITION BY server_name ORDER BY m
                                        RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING), 0) / 60.0 AS trailing_mean,
         min(m) OVER (PARTITION BY server_name) AS first_m
  FROM per_minute
)
SELECT server_name, to_timestamp(m * 60) AS minute, records, trailing_mean::DOUBLE AS trailing_mean
FROM scored WHERE m >= first_m + 60 AND records > 3.0 * trailing_mean
"""

RECORD_LATENESS_SQL = """
WITH late AS (
  SELECT partition, max(epoch_us("timestamp")) OVER (PARTITION BY partition ORDER BY "offset") - epoch_us("timestamp") AS late_us
  FROM change_log
)
SELECT partition, count(*) AS records, count(*) FILTER (late_us > 0) AS late_records,
       quantile_disc(late_us, 0.99) AS p99_us, quantile_disc(late_us, 0.999) AS p999_us, max(late_us) AS max_us
FROM late GROUP BY partition
"""
