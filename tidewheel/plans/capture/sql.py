"""DuckDB SQL equivalents of the capture queries, written for readability rather than scale."""

from tidewheel.plans.capture.history import HISTORY_COLUMNS, PAYLOAD_FIELDS

COLUMNS = ", ".join(HISTORY_COLUMNS)
DAILY_NOW = "TIMESTAMP '2023-07-30 06:00:00'"
FINAL_NOW = "TIMESTAMP '2023-08-03 00:00:00'"

VALID_TIME = """
CASE WHEN strftime(try_strptime(state_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = state_time
     THEN try_strptime(state_time, '%Y-%m-%d %H:%M:%S') END"""

_PAYLOAD = ", ".join(f"entry ->> '{field}' AS {field}" for field in PAYLOAD_FIELDS)

REPLY_CTES = f"""
bodies AS (SELECT *, CASE WHEN json_valid(reply_body) THEN reply_body END::JSON AS body FROM state_replies),
replies AS (
    SELECT reply_id, server_name, fetched_at,
           CASE WHEN json_type(body, '$.stateentry') = 'ARRAY' THEN
                list_filter(json_extract(body, '$.stateentry[*]'), lambda e: json_type(e) = 'OBJECT')
           END AS items
    FROM bodies),
raw_entries AS (
    SELECT reply_id, server_name, fetched_at, unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no
    FROM replies),
payloads AS (SELECT *, {_PAYLOAD}, json_keys(entry) AS names FROM raw_entries),
entries AS (SELECT *, {VALID_TIME} AS state_ts, strftime(state_ts, '%Y-%m') AS ym_state_time FROM payloads),
shapes AS (
    SELECT reply_id, server_name, len(items) AS n_entries,
           list_distinct(flatten(list_transform(items, lambda e: json_keys(e)))) AS names
    FROM replies)"""

HISTORY_CTES = f"""
stored AS (SELECT * REPLACE (nullif(ym_state_time, '') AS ym_state_time) FROM state_changes),
timed AS (SELECT *, {VALID_TIME} AS state_ts FROM state_changes),
months AS (SELECT DISTINCT ym_state_time FROM state_changes WHERE ym_state_time IS NOT NULL),
marks AS (
    SELECT server_name,
           max(state_ts) FILTER (ym_state_time IN (FROM months ORDER BY 1 DESC LIMIT 2)) AS mark,
           max(state_ts) AS mark_anywhere
    FROM timed GROUP BY 1),
shared_mark AS (SELECT max(state_ts) FROM timed WHERE ym_state_time = (SELECT max(ym_state_time) FROM months)),
steps AS (SELECT *, unnest([86400, 3600]) AS step FROM marks WHERE mark <= {DAILY_NOW}),
ends AS (SELECT *, unnest(generate_series({DAILY_NOW}, mark, -to_seconds(step))) AS window_end FROM steps),
requests AS (SELECT *, greatest(window_end - to_seconds(step), mark) AS window_start FROM ends)"""

SERVER_HIGH_WATER = f"""
WITH {HISTORY_CTES}
SELECT server_name, mark, (FROM shared_mark) AS global_mark,
       CASE WHEN mark IS NULL THEN 'none' WHEN mark > {DAILY_NOW} THEN 'future' ELSE 'ok' END AS status,
       date_diff('second', mark, {DAILY_NOW}) AS lag_seconds
FROM marks"""

BACKFILL_WINDOWS = f"""
WITH {HISTORY_CTES}
SELECT server_name, step AS step_seconds,
       row_number() OVER (PARTITION BY server_name, step ORDER BY window_end DESC)::INT AS window_no,
       window_start, window_end
FROM requests"""

REPLY_ENTRIES = f"""
WITH {REPLY_CTES}
SELECT reply_id, entry_no::INT AS entry_no, {COLUMNS}, state_ts, epoch(state_ts)::BIGINT AS state_epoch
FROM entries"""

REPLY_BATCH_AUDIT = f"""
WITH {REPLY_CTES}
SELECT reply_id, server_name, n_entries,
       (CASE WHEN n_entries = 0 THEN 0 ELSE len(names) + 2 END)::INT AS n_columns,
       CASE WHEN n_entries IS NULL THEN 'broken'
            WHEN n_entries = 0 THEN 'empty'
            WHEN NOT list_contains(names, 'state_time') THEN 'no_time'
            WHEN n_entries >= 100000 THEN 'too_many'
            WHEN n_columns != 16 THEN 'wrong_width'
            ELSE 'ok' END AS verdict,
       verdict = 'ok' AS passes_strict,
       verdict IN ('ok', 'too_many', 'wrong_width') AS passes_lenient
FROM shapes"""

CAPTURE_DAILY_BY_SERVER = f"""
WITH {REPLY_CTES}, {HISTORY_CTES}
SELECT {COLUMNS} FROM entries JOIN marks USING (server_name) WHERE state_ts BETWEEN mark AND {DAILY_NOW}"""

CAPTURE_HOURLY_STRICT = f"""
WITH {REPLY_CTES}, {HISTORY_CTES}
SELECT {COLUMNS} FROM entries
WHERE state_ts BETWEEN (FROM shared_mark) AND {FINAL_NOW}
  AND reply_id IN (SELECT reply_id FROM shapes WHERE n_entries < 100000 AND len(names) = 14)"""

CAPTURE_REJECTIONS = f"""
WITH {REPLY_CTES}, {HISTORY_CTES}
SELECT reply_id, r.server_name, if(verdict = 'ok', 'invalid_time', verdict) AS reason, count(entry_no) AS n_entries
FROM state_replies r JOIN ({REPLY_BATCH_AUDIT}) USING (reply_id) LEFT JOIN entries USING (reply_id)
WHERE verdict != 'empty' AND (verdict != 'ok' OR state_ts IS NULL)
  AND coalesce(state_ts >= (FROM shared_mark), window_end > (FROM shared_mark))
  AND coalesce(state_ts, window_end) <= {FINAL_NOW}
GROUP BY 1, 2, 3"""

CAPTURE_RUN_LOG = f"""
WITH {REPLY_CTES}, {HISTORY_CTES}
SELECT r.server_name, window_end, window_start, count(entry_no) AS n_rows,
       (CASE WHEN n_rows = 0 THEN 0 ELSE len(list_distinct(flatten(list(names)))) + 2 END)::INT AS n_columns,
       CASE WHEN n_rows = 0 THEN 'empty'
            WHEN n_rows >= 100000 THEN 'too_many'
            WHEN n_columns != 16 THEN 'wrong_width'
            ELSE 'ok' END AS outcome
FROM requests r
LEFT JOIN entries e ON e.server_name = r.server_name AND state_ts BETWEEN window_start AND window_end
WHERE step = 86400
GROUP BY 1, 2, 3"""

CAPTURE_AND_UPKEEP = f"""
WITH {REPLY_CTES}, {HISTORY_CTES},
added AS (
    SELECT {COLUMNS} FROM entries LEFT JOIN marks USING (server_name)
    WHERE state_ts BETWEEN coalesce(mark, TIMESTAMP '2023-07-01') AND {FINAL_NOW}
    EXCEPT SELECT {COLUMNS} FROM stored),
final AS (SELECT *, true AS is_new FROM added UNION SELECT {COLUMNS}, false FROM stored)
SELECT ym_state_time, server_name, count(*) AS n_rows, count(*) FILTER (is_new) AS n_new,
       max({VALID_TIME}) AS last_time
FROM final GROUP BY 1, 2"""

INCREMENTAL_MERGE_LOOKBACK = f"""
WITH {REPLY_CTES}, {HISTORY_CTES},
inserted AS (
    SELECT {COLUMNS} FROM entries LEFT JOIN marks USING (server_name)
    WHERE state_ts >= coalesce(mark_anywhere - INTERVAL 48 HOUR, state_ts)
    EXCEPT SELECT {COLUMNS} FROM stored)
SELECT {COLUMNS}, coalesce({VALID_TIME} < mark_anywhere, false) AS is_late
FROM inserted LEFT JOIN marks USING (server_name)"""

REFRESH_TOUCHED_MONTHS = f"""
WITH {REPLY_CTES}, {HISTORY_CTES},
both_sides AS (
    SELECT {COLUMNS}, false AS is_new FROM stored
    UNION ALL SELECT {COLUMNS}, true FROM entries WHERE state_ts IS NOT NULL)
SELECT ym_state_time, bool_or(is_new) AS replaced, count(*) FILTER (NOT is_new) AS rows_before,
       CASE WHEN replaced THEN count(DISTINCT ({COLUMNS})) ELSE rows_before END AS rows_after
FROM both_sides GROUP BY 1"""

DEDUP_STATE_PARTITIONS = f"WITH {HISTORY_CTES} SELECT DISTINCT {COLUMNS} FROM stored"

CAPTURE_COVERAGE_GAPS = f"""
WITH asked AS (
    SELECT reply_id, state_replies.server_name, window_start, window_end, verdict IN ('ok', 'empty') AS is_sound
    FROM state_replies JOIN ({REPLY_BATCH_AUDIT}) USING (reply_id) WHERE window_end > window_start),
cuts AS (
    SELECT DISTINCT server_name,
           unnest([window_start, window_end, min(window_start) OVER (), max(window_end) OVER ()]) AS cut
    FROM asked),
pieces AS (
    SELECT server_name, cut, lead(cut) OVER (PARTITION BY server_name ORDER BY cut) AS until,
           (SELECT CASE bool_or(is_sound) WHEN true THEN 'covered' WHEN false THEN 'failed' ELSE 'unasked' END
            FROM asked WHERE server_name = cuts.server_name AND window_start <= cut AND cut < window_end) AS status
    FROM cuts),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY cut)
              - row_number() OVER (PARTITION BY server_name, status ORDER BY cut) AS run
    FROM pieces WHERE until IS NOT NULL),
stretches AS (
    SELECT server_name, min(cut) AS stretch_start, max(until) AS stretch_end, status
    FROM runs GROUP BY server_name, status, run)
SELECT stretches.*, count(reply_id) AS n_replies, count(*) FILTER (NOT is_sound) AS n_unsound
FROM stretches LEFT JOIN asked
    ON asked.server_name = stretches.server_name AND window_start < stretch_end AND stretch_start < window_end
GROUP BY ALL"""

CHECK_AVAILABILITY = f"""
WITH readings AS (
    SELECT server_name, host_name, service_description, {VALID_TIME} AS state_ts, max(state) AS state
    FROM state_changes WHERE state IN ('0', '1', '2', '3') AND state_ts IS NOT NULL GROUP BY ALL),
spells AS (
    SELECT *, count(*) FILTER (state = '0') OVER in_turn AS fine_so_far,
           date_diff('second', state_ts, coalesce(lead(state_ts) OVER in_turn, max(state_ts) OVER server)) AS seconds
    FROM readings
    WINDOW in_turn AS (PARTITION BY server_name, host_name, service_description ORDER BY state_ts),
           server AS (PARTITION BY server_name)),
outages AS (
    SELECT *, sum(seconds) FILTER (state != '0')
              OVER (PARTITION BY server_name, host_name, service_description, fine_so_far) AS outage_seconds
    FROM spells)
SELECT server_name, host_name, service_description, min(state_ts) AS first_time,
       sum(if(state = '0', seconds, 0))::BIGINT AS seconds_fine,
       sum(if(state = '1', seconds, 0))::BIGINT AS seconds_warning,
       sum(if(state = '2', seconds, 0))::BIGINT AS seconds_critical,
       sum(if(state = '3', seconds, 0))::BIGINT AS seconds_unknown,
       seconds_fine / nullif(sum(seconds), 0) AS availability,
       count(DISTINCT fine_so_far) FILTER (state != '0') AS n_outages,
       max(outage_seconds)::BIGINT AS longest_outage_seconds
FROM outages GROUP BY 1, 2, 3"""
