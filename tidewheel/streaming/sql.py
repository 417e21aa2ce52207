"""Batch equivalents of the streaming jobs in DuckDB SQL, computing each final table from the full input."""

from tidewheel.plans.capture.sql import COLUMNS, REPLY_CTES
from tidewheel.plans.energy.sql import FUEL_SHARE, LINE_CTES
from tidewheel.plans.storms.sql import FEATURE_CTES

STREAM_CAPTURE_INGEST = (
    f"WITH {REPLY_CTES} SELECT {COLUMNS} FROM entries WHERE state_ts IS NOT NULL"
)

STREAM_STATE_DEDUP = f"""
WITH {REPLY_CTES}
SELECT DISTINCT {COLUMNS} FROM entries WHERE state_ts BETWEEN fetched_at - INTERVAL 24 HOUR AND fetched_at"""

STREAM_SERVER_MARKS = f"""
WITH {REPLY_CTES}
SELECT server_name, count(*) AS n_replies, count(*) FILTER (items IS NULL) AS n_broken,
       coalesce(sum(len(items)), 0)::BIGINT AS n_entries,
       (SELECT max(state_ts) FROM entries e WHERE e.server_name = r.server_name) AS mark,
       max(fetched_at) AS last_fetched_at
FROM replies r GROUP BY 1"""

STREAM_STORM_LABELS = f"""
WITH {FEATURE_CTES}
SELECT number, time_opened, close_count, minute_count, label FROM features"""

STREAM_STORM_SCORING = f"""
WITH {FEATURE_CTES},
inputs AS (
    SELECT number, avg_count, network_incident::INT + nagios_incident::INT + autosys_incident::INT AS n_flags,
           (ln(avg_count + 1) - 2) / 1.5 AS s
    FROM features)
SELECT number, avg_count, n_flags, 1 / (1 + exp(-(-2 + 2 * s + n_flags * (0.5 + 0.25 * s)))) AS probability,
       probability > 0.5 AS predicted_label
FROM inputs"""

STREAM_ENERGY_RATIO = f"""
WITH {LINE_CTES}
SELECT year, state, count(*) AS n_lines, sum(total)::DOUBLE AS total_fuel, sum(electric)::DOUBLE AS electric_fuel,
       {FUEL_SHARE} AS percent_electric_consumption,
       coalesce(percent_electric_consumption BETWEEN 0.1 AND 0.9, false) AS in_band
FROM typed WHERE len(f) = 97 AND plant_id IS NOT NULL AND year BETWEEN 2008 AND 2021 AND state IS NOT NULL
GROUP BY 1, 2"""

STREAM_ORDER_REFRESH = """
SELECT order_id, order_no, count(*) AS n_records, count(*) FILTER (kind = 'DAT_COL') AS n_measurements,
       max(time_stamp) AS last_change,
       first(dc_value ORDER BY time_stamp DESC NULLS LAST, record_id DESC) FILTER (kind = 'DAT_COL')
           AS last_dc_value
FROM work_orders JOIN order_records USING (order_id) GROUP BY 1, 2 HAVING n_measurements > 0"""
