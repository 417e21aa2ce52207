"""DuckDB SQL equivalents of the storm queries, using plain range windows over full tables."""

from tidewheel.plans.capture.sql import VALID_TIME

FLAG_COLUMNS = """
regexp_matches(lower(coalesce(description, '')),
               'socket timeout|nic redundancy|ping failure|networkredundancylostalarm') AS network_incident,
contains(lower(coalesce(description, '')), 'nagios') AS nagios_incident,
contains(lower(coalesce(description, '')), 'autosys') AS autosys_incident"""

STORM_COLUMNS = """
CASE WHEN network_incident THEN scaled_log_avg_count ELSE 0 END AS network_storm,
CASE WHEN nagios_incident THEN scaled_log_avg_count ELSE 0 END AS nagios_storm,
CASE WHEN autosys_incident THEN scaled_log_avg_count ELSE 0 END AS autosys_storm"""

FEATURE_CTES = f"""
tickets AS (
    SELECT DISTINCT number, opened_at, description, close_notes, coalesce(close_notes, 'no notes') AS note,
           epoch(date_trunc('second', opened_at))::BIGINT AS tick
    FROM incidents WHERE opened_at IS NOT NULL),
counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY note ORDER BY tick RANGE BETWEEN 450 PRECEDING AND 450 FOLLOWING)
               AS close_count,
           count(*) OVER (ORDER BY tick RANGE BETWEEN 30 PRECEDING AND 30 FOLLOWING) AS minute_count
    FROM tickets),
features AS (
    SELECT *, opened_at AS time_opened, {FLAG_COLUMNS}, close_count >= 15 AS label,
           max(minute_count) OVER (ORDER BY tick RANGE BETWEEN 450 PRECEDING AND 450 FOLLOWING) AS avg_count
    FROM counted)"""

CHANGES_CTE = f"""
changes AS (
    SELECT *, epoch(state_ts)::BIGINT AS tick
    FROM (SELECT DISTINCT *, {VALID_TIME} AS state_ts FROM state_changes) WHERE state_ts IS NOT NULL)"""

INCIDENT_FEATURES = f"""
WITH {FEATURE_CTES}
SELECT number, time_opened, network_incident, nagios_incident, autosys_incident, avg_count, description,
       close_notes, close_count, minute_count, label
FROM features"""

INCIDENT_EXTERNAL_TABLE = """
SELECT nullif(ym_opened, '') AS ym_opened, count(*) AS n_rows, count(DISTINCT number) AS n_incidents,
       min(opened_at) AS first_opened, max(opened_at) AS last_opened
FROM incidents GROUP BY 1"""

INCIDENT_JSON_EXPORT = """
SELECT number, epoch_ms(date_trunc('millisecond', opened_at)) AS opened_ms,
       date_trunc('millisecond', opened_at) AS opened_at, description, close_notes
FROM incidents"""

STORM_MODEL_INPUTS = f"""
WITH {FEATURE_CTES},
period AS (
    SELECT *, ln(avg_count + 1) AS x,
           CASE WHEN rank() OVER (ORDER BY time_opened) <= ceil(0.75 * count(*) OVER ())
                THEN 'train' ELSE 'eval' END AS split
    FROM features WHERE time_opened >= TIMESTAMP '2023-03-03'),
train AS (FROM period WHERE split = 'train'),
scaled AS (
    SELECT *, CASE WHEN (SELECT min(x) = max(x) FROM train) THEN 0
                   ELSE (x - (SELECT avg(x) FROM train)) / (SELECT stddev_pop(x) FROM train)
              END AS scaled_log_avg_count
    FROM period)
SELECT number, time_opened, split, label, network_incident, nagios_incident, autosys_incident,
       scaled_log_avg_count, {STORM_COLUMNS}
FROM scaled"""

STORM_MONTH_SCORING = f"""
WITH tickets AS (
    SELECT DISTINCT number, date_trunc('millisecond', opened_at) AS opened_at,
           coalesce(description, 'no description') AS description,
           coalesce(close_notes, 'no notes') AS close_notes
    FROM incidents WHERE ym_opened = '2023-07' AND opened_at IS NOT NULL),
counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY close_notes ORDER BY epoch_ms(opened_at)
                          RANGE BETWEEN 450000 PRECEDING AND 450000 FOLLOWING) AS max_close_count,
           count(*) OVER (ORDER BY epoch_ms(opened_at)
                          RANGE BETWEEN 30000 PRECEDING AND 30000 FOLLOWING) AS minute_count
    FROM tickets),
peaks AS (
    SELECT *, {FLAG_COLUMNS},
           max(minute_count) OVER (ORDER BY epoch_ms(opened_at)
                                   RANGE BETWEEN 450000 PRECEDING AND 450000 FOLLOWING) AS avg_count
    FROM counted),
scaled AS (
    SELECT *, CASE WHEN min(x) OVER () = max(x) OVER () THEN 0
                   ELSE (x - avg(x) OVER ()) / stddev_pop(x) OVER () END AS scaled_log_avg_count
    FROM (SELECT *, ln(avg_count + 1) AS x FROM peaks))
SELECT number, opened_at, description, close_notes, max_close_count, avg_count, network_incident,
       nagios_incident, autosys_incident, scaled_log_avg_count, {STORM_COLUMNS},
       scaled_log_avg_count + network_storm + nagios_storm + autosys_storm > 0.9 AS predicted_values
FROM scaled"""

STORM_EPISODES = f"""
WITH {FEATURE_CTES},
gaps AS (
    SELECT *, coalesce(tick - lag(tick) OVER (PARTITION BY note ORDER BY tick) > 450, true) AS starts
    FROM features WHERE label),
members AS (SELECT *, sum(starts::INT) OVER (PARTITION BY note ORDER BY tick) AS episode FROM gaps)
SELECT note AS close_notes, min(opened_at) AS started_at, max(opened_at) AS ended_at, count(*) AS n_incidents,
       min(number) AS first_number
FROM members GROUP BY note, episode"""

STORM_DAILY_SUMMARY = f"""
WITH {FEATURE_CTES}
SELECT opened_at::DATE AS opened_day, count(*) AS n_incidents, count(*) FILTER (label) AS n_storm,
       n_storm / n_incidents AS storm_share, count(DISTINCT note) FILTER (label) AS n_storm_notes,
       max(minute_count) AS peak_minute_count
FROM features GROUP BY 1"""

HOST_FLAP_WINDOWS = f"""
WITH {CHANGES_CTE}
SELECT DISTINCT host_name, state_ts, count(*) OVER (PARTITION BY host_name, tick) AS n_changes,
       count(*) OVER (PARTITION BY host_name ORDER BY tick RANGE BETWEEN 450 PRECEDING AND 450 FOLLOWING)
           AS near_count,
       near_count >= 15 AS flapping
FROM changes WHERE host_name IS NOT NULL"""

ALERTS_AROUND_INCIDENTS = f"""
WITH {FEATURE_CTES}, {CHANGES_CTE}
SELECT number, opened_at, count(*) FILTER (abs(c.tick - t.tick) <= 30) AS changes_30s,
       count(c.tick) AS changes_450s, count(*) FILTER (state = '2') AS critical_450s
FROM tickets t LEFT JOIN changes c ON c.tick BETWEEN t.tick - 450 AND t.tick + 450
GROUP BY 1, 2"""
