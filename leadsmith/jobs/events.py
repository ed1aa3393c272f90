"""Run-monitoring jobs over the progress event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.sql_text import WS_SQL
from ..operators import approx
from ..operators import events as ev
from ..sources.tables import read_table


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "progress_events")


def run_status(spark: SparkSession, base: str) -> DataFrame:
    """Current status of every run, folded from its events."""
    return ev.run_status(_events(spark, base))


def run_history(spark: SparkSession, base: str) -> DataFrame:
    """One history row per run: job, start, state, leads, duration."""
    return ev.run_history(_events(spark, base), read_table(spark, base, "scrape_jobs"))


def run_log_tail(spark: SparkSession, base: str) -> DataFrame:
    """The last 100 dashboard log lines of each run."""
    return ev.run_log_tail(_events(spark, base))


def city_yield(spark: SparkSession, base: str) -> DataFrame:
    """Per run and city: listings found, leads kept, finished or not."""
    return ev.city_yield(_events(spark, base))


def running_lead_total(spark: SparkSession, base: str) -> DataFrame:
    """Reported running lead totals checked against per-city leads."""
    return ev.running_lead_total(_events(spark, base))


def job_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per job: runs, checkpointed cities, latest run state and leads."""
    return ev.job_progress(
        read_table(spark, base, "scrape_jobs"), _events(spark, base), read_table(spark, base, "completed_cities")
    )


def stalled_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs still running whose last event is 30 minutes or more before the newest event."""
    return ev.stalled_runs(_events(spark, base))


def approx_listing_interval_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 0.5/0.9/0.99 quantiles of seconds spent per listing."""
    return approx.interval_quantiles(ev.listing_intervals(_events(spark, base)), "interval_s")


_DEDUPED = "SELECT DISTINCT ON (run_id, event_seq) * FROM progress_events"
_PCT = (
    "least(floor(({d})::DOUBLE / greatest(coalesce(total_cities, 0)::DOUBLE, 1.0) * 100.0), 99)"
)

# run_status: every run's events folded in event_seq order.
RUN_STATUS_SQL = f"""
WITH d AS ({_DEDUPED}), a AS (
  SELECT run_id, max(job_id) AS job_id,
    arg_max_null(state, event_seq) FILTER (WHERE event_type IN ('run_start', 'stop_requested', 'run_end')) AS st,
    max(event_seq) FILTER (WHERE event_type IN ('run_start', 'stop_requested', 'run_end')) AS st_seq,
    arg_max_null(city, event_seq) FILTER (WHERE event_type = 'city_start') AS cs_city,
    arg_max_null(coalesce(city_index, 0), event_seq) FILTER (WHERE event_type = 'city_start') AS cs_idx,
    arg_max_null(coalesce(total_cities, 0), event_seq) FILTER (WHERE event_type = 'city_start') AS cs_tot,
    max(event_seq) FILTER (WHERE event_type = 'city_start') AS cs_seq,
    arg_max_null(CASE WHEN event_type = 'city_start' THEN 0 ELSE coalesce(business_index, 0) END, event_seq)
      FILTER (WHERE event_type IN ('city_start', 'business_progress')) AS bi,
    arg_max_null(CASE WHEN event_type = 'city_start' THEN 0 ELSE coalesce(total_businesses, 0) END, event_seq)
      FILTER (WHERE event_type IN ('city_start', 'businesses_found', 'business_progress')) AS tb,
    arg_max_null(coalesce(city_index, 0), event_seq) FILTER (WHERE event_type = 'city_done') AS cd_idx,
    arg_max_null(coalesce(total_leads, 0), event_seq) FILTER (WHERE event_type = 'city_done') AS cd_leads,
    arg_max_null(CASE WHEN event_type = 'city_start' THEN {_PCT.format(d="coalesce(city_index, 0) - 1")}
                      ELSE {_PCT.format(d="coalesce(city_index, 0)")} END, event_seq)
      FILTER (WHERE event_type IN ('city_start', 'city_done')) AS pct,
    max(event_seq) FILTER (WHERE event_type IN ('city_start', 'city_done')) AS pct_seq,
    min(event_seq) FILTER (WHERE event_type = 'stop_requested') AS stop_seq,
    count(*) FILTER (WHERE event_type IN ('city_start', 'businesses_found', 'log', 'stop_requested')) AS log_lines
  FROM d GROUP BY run_id
), e AS (
  SELECT d.run_id, max(d.event_seq) AS end_seq FROM d JOIN a USING (run_id)
  WHERE d.event_type = 'run_end' AND d.state = 'completed' AND (a.stop_seq IS NULL OR d.event_seq < a.stop_seq)
  GROUP BY d.run_id
)
SELECT a.run_id, a.job_id,
  CASE WHEN st_seq IS NULL THEN 'idle' ELSE st END AS state,
  coalesce(cs_city, '') AS current_city,
  CAST(coalesce(cs_idx, 0) AS INTEGER) AS current_city_index,
  CAST(coalesce(cs_tot, 0) AS INTEGER) AS total_cities,
  CAST(coalesce(bi, 0) AS INTEGER) AS current_business_index,
  CAST(coalesce(tb, 0) AS INTEGER) AS total_businesses,
  CAST(coalesce(cd_idx, 0) AS INTEGER) AS cities_completed,
  CAST(coalesce(cd_leads, 0) AS INTEGER) AS leads_found,
  CAST(CASE WHEN e.end_seq IS NOT NULL AND (pct_seq IS NULL OR e.end_seq > pct_seq) THEN 100 ELSE coalesce(pct, 0) END
       AS INTEGER) AS progress_pct,
  CAST(log_lines AS BIGINT) AS log_lines
FROM a LEFT JOIN e USING (run_id)
"""

_HISTORY_AGG = f"""
WITH d AS ({_DEDUPED}), a AS (
  SELECT run_id, max(job_id) AS job_id,
    coalesce(arg_min_null(ts, event_seq) FILTER (WHERE event_type = 'run_start'), arg_min_null(ts, event_seq)) AS started_at,
    coalesce(arg_max_null(state, event_seq) FILTER (WHERE state IS NOT NULL), 'running') AS status,
    CAST(coalesce(arg_max_null(total_leads, event_seq) FILTER (WHERE event_type = 'city_done'), 0) AS BIGINT) AS leads_found,
    coalesce(arg_max_null(ts, event_seq) FILTER (WHERE event_type = 'run_end'), arg_max_null(ts, event_seq)) AS ended_at
  FROM d GROUP BY run_id
), h AS (
  SELECT a.*, CAST((epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS BIGINT) AS duration_s FROM a
)
"""

# run_history: one row per run with its job, state, leads and duration.
RUN_HISTORY_SQL = _HISTORY_AGG + f"""
SELECT h.run_id, h.job_id, trim(coalesce(j.business_type, ''), {WS_SQL}) AS business_type,
  trim(coalesce(j.country, ''), {WS_SQL}) AS country, CAST(coalesce(j.max_cities, 30) AS INTEGER) AS max_cities,
  h.started_at, h.status, h.leads_found, h.duration_s,
  CASE WHEN duration_s // 60 > 0 THEN CAST(duration_s // 60 AS VARCHAR) || 'm ' || CAST(duration_s % 60 AS VARCHAR) || 's'
       ELSE CAST(duration_s % 60 AS VARCHAR) || 's' END AS duration
FROM h LEFT JOIN scrape_jobs j ON j.job_id = h.job_id
"""

# run_log_tail: the last 100 dashboard log lines of each run.
RUN_LOG_TAIL_SQL = f"""
WITH d AS ({_DEDUPED}), l AS (
  SELECT run_id, event_seq, CASE event_type
    WHEN 'city_start' THEN '{ev.CITY_START_LINE.split("%s")[0]}' || coalesce(CAST(city_index AS VARCHAR), '?') || '/'
         || coalesce(CAST(total_cities AS VARCHAR), '?') || ': ' || coalesce(city, '?')
    WHEN 'businesses_found' THEN '{ev.BUSINESSES_FOUND_LINE.split("%s")[0]}' || CAST(coalesce(total_businesses, 0) AS VARCHAR)
         || ' businesses in ' || coalesce(city, '?')
    WHEN 'city_done' THEN '✅ Completed ' || coalesce(city, '?') || ' — ' || CAST(coalesce(city_leads_count, 0) AS VARCHAR)
         || ' leads found (total: ' || CAST(coalesce(total_leads, 0) AS VARCHAR) || ')'
    WHEN 'log' THEN coalesce(message, '')
    ELSE '{ev.STOP_REQUESTED_LINE}' END AS line
  FROM d WHERE event_type IN ('city_start', 'businesses_found', 'city_done', 'log', 'stop_requested')
), t AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_seq DESC) AS r FROM l)
SELECT run_id, event_seq, CAST(row_number() OVER (PARTITION BY run_id ORDER BY event_seq) AS BIGINT) AS line_no, line
FROM t WHERE r <= 100
"""

# city_yield: per run and started city, listings found, leads kept, finished or not.
CITY_YIELD_SQL = f"""
WITH d AS ({_DEDUPED}), s AS (
  SELECT run_id, job_id, event_seq, city, city_index,
    lead(event_seq) OVER (PARTITION BY run_id ORDER BY event_seq) AS next_seq,
    row_number() OVER (PARTITION BY run_id, city_index ORDER BY event_seq DESC) AS rk
  FROM d WHERE event_type = 'city_start'
), f AS (
  SELECT s.run_id, s.event_seq AS s_seq, arg_max_null(coalesce(d.total_businesses, 0), d.event_seq) AS found
  FROM s JOIN d ON d.run_id = s.run_id AND d.event_type = 'businesses_found' AND d.event_seq > s.event_seq
    AND (s.next_seq IS NULL OR d.event_seq < s.next_seq)
  GROUP BY 1, 2
), c AS (
  SELECT run_id, city_index, arg_max_null(coalesce(city_leads_count, 0), event_seq) AS leads
  FROM d WHERE event_type = 'city_done' GROUP BY 1, 2
)
SELECT s.run_id, s.job_id, s.city, CAST(s.city_index AS INTEGER) AS city_index,
  CAST(coalesce(f.found, 0) AS BIGINT) AS listings_found, CAST(coalesce(c.leads, 0) AS BIGINT) AS leads_kept,
  c.run_id IS NOT NULL AS done
FROM s LEFT JOIN f ON f.run_id = s.run_id AND f.s_seq = s.event_seq
LEFT JOIN c ON c.run_id = s.run_id AND c.city_index IS NOT DISTINCT FROM s.city_index
WHERE s.rk = 1
"""

# running_lead_total: reported running totals against base plus cumulative per-city leads.
RUNNING_LEAD_TOTAL_SQL = f"""
WITH d AS ({_DEDUPED}), c AS (
  SELECT run_id, event_seq, city, CAST(total_leads AS BIGINT) AS reported,
    CAST(first_value(coalesce(total_leads, 0) - coalesce(city_leads_count, 0)) OVER (PARTITION BY run_id ORDER BY event_seq)
       + sum(coalesce(city_leads_count, 0)) OVER (PARTITION BY run_id ORDER BY event_seq ROWS UNBOUNDED PRECEDING)
       AS BIGINT) AS computed
  FROM d WHERE event_type = 'city_done'
)
SELECT *, reported = computed AS consistent FROM c
"""

# job_progress: runs, checkpointed cities and the latest run per job.
JOB_PROGRESS_SQL = _HISTORY_AGG + f"""
, r AS (
  SELECT job_id, count(*) AS runs, arg_max_null(status, (started_at, run_id)) AS last_status,
    arg_max_null(leads_found, (started_at, run_id)) AS last_leads
  FROM h GROUP BY job_id
), k AS (
  SELECT job_id, count(DISTINCT trim(city, {WS_SQL})) AS checkpointed FROM completed_cities
  WHERE trim(coalesce(city, ''), {WS_SQL}) <> '' GROUP BY job_id
)
SELECT j.job_id, CAST(coalesce(r.runs, 0) AS BIGINT) AS runs, CAST(coalesce(k.checkpointed, 0) AS BIGINT) AS checkpointed,
  r.last_status, CAST(r.last_leads AS BIGINT) AS last_leads
FROM scrape_jobs j LEFT JOIN r ON r.job_id = j.job_id LEFT JOIN k ON k.job_id = j.job_id
"""

# stalled_runs: running or stopping runs idle for 30 minutes or more before the newest event.
STALLED_RUNS_SQL = f"""
WITH d AS ({_DEDUPED}), r AS (
  SELECT run_id, max(job_id) AS job_id,
    coalesce(arg_max_null(state, event_seq) FILTER (WHERE state IS NOT NULL), 'running') AS status,
    max(ts) AS last_event_at
  FROM d GROUP BY run_id
), n AS (SELECT max(ts) AS now FROM progress_events)
SELECT run_id, job_id, status, last_event_at,
  CAST((epoch_us(now) - epoch_us(last_event_at)) // 60000000 AS BIGINT) AS idle_minutes
FROM r, n
WHERE status IN ('running', 'stopping') AND (epoch_us(now) - epoch_us(last_event_at)) // 60000000 >= 30
"""
