"""The reports stated in plain SQL (DuckDB dialect), over the tables registered as views by name.

Each constant computes what the report of the same name in ``reports``
computes, written independently of the Spark code so the two can be
compared. Times are TIMESTAMPTZ and the session time zone is UTC.
"""

# Typing rules: ids are trimmed base-10 integers with optional sign (64-bit, else NULL);
# event times are ISO-8601 dates or date-times, with a bare year meaning January 1.
_ID = r"""CASE WHEN regexp_full_match({c}, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim({c}, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) END"""
_TS = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{4}}(-[0-9]{{2}}(-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]+)?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?)?)?)?')
     THEN TRY_CAST(CASE length({c}) WHEN 4 THEN {c} || '-01-01' WHEN 7 THEN {c} || '-01' ELSE {c} END AS TIMESTAMPTZ) END"""


def _id(c: str) -> str:
    return _ID.format(c=c)


def _ts(c: str) -> str:
    return _TS.format(c=c)


_UTC_DATE = "CAST(timezone('UTC', {c}) AS DATE)"

TYPED_CTE = f"""typed AS (
  SELECT {_id('event_id')} AS event_id, {_id('user_id')} AS user_id, event_type,
         {_ts('event_ts')} AS event_ts, ingestion_ts, source_file
  FROM event_deliveries)"""

LATEST_CTE = TYPED_CTE + """,
latest AS (
  SELECT event_id, user_id, event_type, event_ts, ingestion_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingestion_ts DESC NULLS LAST,
             source_file DESC NULLS LAST, event_ts DESC NULLS LAST, user_id DESC NULLS LAST,
             event_type DESC NULLS LAST) AS pos
    FROM typed WHERE event_id IS NOT NULL) ranked
  WHERE pos = 1)"""

UPSERTED_CTE = LATEST_CTE + """,
upserted AS (
  SELECT * FROM curated_events c WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.event_id = c.event_id)
  UNION ALL SELECT * FROM latest)"""

DAY = _UTC_DATE.format(c="event_ts")

DAILY_EVENT_COUNTS = f"""WITH {LATEST_CTE}
SELECT {DAY} AS event_date, event_type, count(*) AS event_count FROM latest GROUP BY ALL"""

EVENTS_PER_DAY = f"""WITH {LATEST_CTE}
SELECT {DAY} AS event_date, count(*) AS event_count FROM latest GROUP BY ALL"""

EVENTS_BY_TYPE = f"""WITH {LATEST_CTE}
SELECT event_type, count(*) AS event_count FROM latest GROUP BY ALL"""

LATEST_PER_KEY = f"""WITH {LATEST_CTE} SELECT * FROM latest"""

CONFORMED_EVENTS = f"""WITH {TYPED_CTE}
SELECT event_id, user_id, event_type, event_ts, ingestion_ts FROM typed WHERE event_id IS NOT NULL"""

CURATED_AFTER_UPSERT = f"""WITH {UPSERTED_CTE} SELECT * FROM upserted"""

DAILY_COUNTS_AFTER_UPSERT = f"""WITH {UPSERTED_CTE}
SELECT {DAY} AS event_date, event_type, count(*) AS event_count FROM upserted GROUP BY ALL"""

FUTURE_EVENTS = f"""WITH {LATEST_CTE}
SELECT * FROM latest WHERE event_ts > TIMESTAMPTZ '2025-01-01 00:00:00+00'"""

INCREMENTAL_SLICE = """SELECT * FROM event_deliveries WHERE ingestion_ts > TIMESTAMPTZ '2024-02-15 00:00:00+00'"""

RAW_BATCH_METRICS = """SELECT ingestion_ts, count(*) AS n_rows,
  count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS distinct_event_id,
  count(*) - count(DISTINCT event_id) - max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS duplicate_event_id,
  count(*) - count(event_id) AS null_event_id,
  count(*) - count(event_ts) AS null_event_ts,
  count(DISTINCT event_type) + max(CASE WHEN event_type IS NULL THEN 1 ELSE 0 END) AS distinct_event_type
FROM event_deliveries GROUP BY ingestion_ts"""

_CURATED_METRICS = """SELECT b.ingestion_ts, count(*) AS row_count,
  count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS distinct_event_id,
  count(*) - count(event_id) AS null_event_id,
  count(*) - count(event_ts) AS null_event_ts,
  coalesce(any_value(d.n), 0) AS duplicate_event_id,
  count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('click', 'view')) AS invalid_event_type,
  any_value(u.m) AS max_events_per_user,
  count(*) FILTER (WHERE event_ts > TIMESTAMPTZ '2025-01-01 00:00:00+00') AS future_event_ts
FROM batch b
LEFT JOIN (SELECT ingestion_ts, count(*) AS n FROM (SELECT ingestion_ts, event_id FROM batch WHERE event_id IS NOT NULL
           GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL) d ON d.ingestion_ts = b.ingestion_ts
LEFT JOIN (SELECT ingestion_ts, max(n) AS m FROM (SELECT ingestion_ts, user_id, count(*) AS n FROM batch GROUP BY ALL)
           GROUP BY ALL) u ON u.ingestion_ts = b.ingestion_ts
GROUP BY b.ingestion_ts"""

CLEAN_BATCH_METRICS = f"""WITH {TYPED_CTE},
batch AS (
  SELECT event_id, user_id, event_type, event_ts, ingestion_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY ingestion_ts, event_id ORDER BY source_file DESC NULLS LAST,
             event_ts DESC NULLS LAST, user_id DESC NULLS LAST, event_type DESC NULLS LAST) AS pos
    FROM typed WHERE event_id IS NOT NULL) r WHERE pos = 1)
{_CURATED_METRICS}"""

UNCLEANED_BATCH_METRICS = f"""WITH {TYPED_CTE}, batch AS (SELECT * FROM typed)
{_CURATED_METRICS}"""

_GOLD_OF_CURATED = f"""gold AS (SELECT {DAY} AS event_date, event_type, count(*) AS event_count FROM curated_events GROUP BY ALL)"""

AGGREGATE_METRICS = f"""WITH {_GOLD_OF_CURATED}
SELECT count(*) AS gold_rows, count(*) - count(event_date) AS null_event_date,
       count(*) - count(event_type) AS null_event_type,
       count(*) FILTER (WHERE event_count <= 0) AS non_positive_event_count FROM gold"""

RECONCILIATION = f"""WITH {_GOLD_OF_CURATED},
s AS (SELECT count(*) AS silver_rows FROM curated_events),
g AS (SELECT CAST(coalesce(sum(event_count), 0) AS BIGINT) AS gold_event_sum FROM gold)
SELECT silver_rows, gold_event_sum, silver_rows - gold_event_sum AS gold_silver_diff,
       CAST(silver_rows = gold_event_sum AS BIGINT) AS gold_equals_silver FROM s, g"""

AGGREGATE_CONTRACT_REPORT = f"""WITH {_GOLD_OF_CURATED},
v AS (SELECT count(*) FILTER (WHERE event_count <= 0) AS p,
             count(*) FILTER (WHERE event_date IS NULL OR event_type IS NULL) AS d FROM gold)
SELECT 'event_count_positive' AS rule, p AS violations, p = 0 AS passed FROM v
UNION ALL SELECT 'dimensions_not_null', d, d = 0 FROM v"""

KEY_CONTRACT_REPORT = f"""WITH {TYPED_CTE},
v AS (SELECT count(*) - count(event_id) AS n,
             count(*) - count(DISTINCT event_id) - max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS u FROM typed)
SELECT 'event_id_not_null' AS rule, n AS violations, n = 0 AS passed FROM v
UNION ALL SELECT 'event_id_unique', u, u = 0 FROM v"""

DAILY_ACTIVE_USERS = f"""SELECT {DAY} AS event_date, count(DISTINCT user_id) AS active_users, count(*) AS events
FROM curated_events WHERE event_ts IS NOT NULL GROUP BY ALL"""

EVENTS_PER_USER_DAY = f"""SELECT user_id, {DAY} AS event_date, count(*) AS events, count(DISTINCT event_type) AS distinct_types
FROM curated_events GROUP BY ALL"""

TOP_USERS_BY_EVENTS = """SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events
FROM (SELECT user_id, count(*) AS events FROM curated_events WHERE user_id IS NOT NULL GROUP BY ALL)
ORDER BY events DESC, user_id LIMIT 10"""

HOURLY_TYPE_COUNTS = """SELECT date_trunc('hour', timezone('UTC', event_ts)) AT TIME ZONE 'UTC' AS window_start, event_type,
       count(*) AS event_count
FROM curated_events WHERE event_ts IS NOT NULL GROUP BY ALL"""

DAILY_TYPE_SHARE = f"""SELECT *, event_count / sum(event_count) OVER (PARTITION BY event_date) AS share FROM (
  SELECT {DAY} AS event_date, event_type, count(*) AS event_count FROM curated_events
  WHERE event_ts IS NOT NULL GROUP BY ALL)"""

DAILY_COUNTS_ROLLUP = f"""SELECT CASE grouping(event_date, event_type) WHEN 0 THEN 'type' WHEN 1 THEN 'day' ELSE 'total' END AS level,
       event_date, event_type, count(*) AS event_count
FROM (SELECT {DAY} AS event_date, event_type FROM curated_events)
GROUP BY ROLLUP (event_date, event_type)"""

USER_FIRST_LAST_SEEN = """SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen, count(*) AS events
FROM curated_events WHERE user_id IS NOT NULL GROUP BY ALL"""

ROW_PREVIEW = """SELECT * FROM curated_events ORDER BY event_id LIMIT 20"""

QUARANTINE_BAD_ROWS = f"""SELECT * FROM (
  SELECT *, CASE WHEN event_id IS NULL THEN 'null_event_id'
                 WHEN {_id('event_id')} IS NULL THEN 'bad_event_id'
                 WHEN event_ts IS NULL THEN 'null_event_ts'
                 WHEN {_ts('event_ts')} IS NULL THEN 'bad_event_ts'
                 WHEN event_type IS NULL THEN 'null_event_type' END AS reason
  FROM event_deliveries) WHERE reason IS NOT NULL"""

UNPARSEABLE_VALUES = f"""SELECT * FROM (
  SELECT source_file, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NOT NULL AND {_id('event_id')} IS NULL) AS bad_values
  FROM event_deliveries GROUP BY ALL
  UNION ALL SELECT source_file, 'user_id', count(*) FILTER (WHERE user_id IS NOT NULL AND {_id('user_id')} IS NULL)
  FROM event_deliveries GROUP BY ALL
  UNION ALL SELECT source_file, 'event_ts', count(*) FILTER (WHERE event_ts IS NOT NULL AND {_ts('event_ts')} IS NULL)
  FROM event_deliveries GROUP BY ALL) WHERE bad_values > 0"""

CONFLICTING_COPIES = f"""SELECT source_file, event_id, count(*) AS copies,
       count(DISTINCT coalesce('v' || user_id, 'n') || chr(1) || coalesce('v' || event_type, 'n') || chr(1) || coalesce('v' || event_ts, 'n')) AS variants
FROM (SELECT source_file, {_id('event_id')} AS event_id, user_id, event_type, event_ts FROM event_deliveries)
WHERE event_id IS NOT NULL GROUP BY ALL HAVING variants >= 2"""

CORRECTIONS_MOVING_DAYS = f"""WITH {TYPED_CTE},
ends AS (SELECT event_id,
  first_value(event_ts) OVER w AS f, last_value(event_ts) OVER w AS l,
  row_number() OVER w AS pos
  FROM typed WHERE event_id IS NOT NULL
  WINDOW w AS (PARTITION BY event_id ORDER BY ingestion_ts ASC NULLS FIRST, source_file ASC NULLS FIRST,
               event_ts ASC NULLS FIRST, user_id ASC NULLS FIRST, event_type ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT event_id, {_UTC_DATE.format(c='f')} AS first_date, {_UTC_DATE.format(c='l')} AS last_date
FROM ends WHERE pos = 1 AND {_UTC_DATE.format(c='f')} IS DISTINCT FROM {_UTC_DATE.format(c='l')}"""

LATE_ARRIVALS = f"""SELECT CAST({_UTC_DATE.format(c='ingestion_ts')} - {_UTC_DATE.format(c='t')} AS INTEGER) AS lag_days,
       count(*) AS deliveries, count(DISTINCT event_id) AS distinct_event_ids
FROM (SELECT *, {_ts('event_ts')} AS t FROM event_deliveries) WHERE t IS NOT NULL GROUP BY ALL"""

INVALID_TYPE_BREAKDOWN = """SELECT event_type, count(*) AS rows, count(DISTINCT source_file) AS files FROM event_deliveries
WHERE event_type IS NOT NULL AND event_type NOT IN ('click', 'view') GROUP BY ALL"""

TYPE_VARIANTS = r"""SELECT event_type,
  CASE WHEN lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN ('click', 'view')
       THEN lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) END AS canonical_type,
  count(*) AS rows
FROM event_deliveries WHERE event_type IS NOT NULL GROUP BY ALL"""

FILE_QUALITY_SCORECARD = """SELECT source_file, count(*) AS n_rows,
  count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS distinct_event_id,
  count(*) - count(DISTINCT event_id) - max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS duplicate_event_id,
  count(*) - count(event_id) AS null_event_id, count(*) - count(event_ts) AS null_event_ts,
  count(*) - count(user_id) AS null_user_id, count(*) - count(event_type) AS null_event_type
FROM event_deliveries GROUP BY ALL"""

_BASE_NAME = "url_decode(regexp_extract({c}, '[^/]*$'))"

INGESTED_FILES = f"""SELECT DISTINCT {_BASE_NAME.format(c='source_file')} AS file_name FROM event_deliveries"""

RAW_HIGH_WATER_MARK = f"""SELECT ingestion_ts, max({_BASE_NAME.format(c='source_file')}) AS last_processed
FROM event_deliveries GROUP BY ALL"""

HOT_KEY_SHARE = """WITH cols AS (
  SELECT 'event_id' AS column_name, event_id AS value FROM event_deliveries
  UNION ALL SELECT 'user_id', user_id FROM event_deliveries
  UNION ALL SELECT 'event_type', event_type FROM event_deliveries
  UNION ALL SELECT 'source_file', source_file FROM event_deliveries),
counts AS (SELECT column_name, value, count(*) AS n FROM cols WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS pos FROM counts)
SELECT column_name, value AS top_value, n AS top_rows, n / (SELECT count(*) FROM event_deliveries) AS share
FROM ranked WHERE pos = 1"""

DEDUP_RATIO_PER_DAY = f"""WITH {TYPED_CTE}
SELECT {DAY} AS event_date, count(*) AS deliveries, count(DISTINCT event_id) AS distinct_events,
       count(*) - count(DISTINCT event_id) AS surplus
FROM typed WHERE event_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL"""

ID_USER_CONFLICTS = f"""WITH {TYPED_CTE}
SELECT event_id, count(DISTINCT user_id) AS distinct_users, min(user_id) AS min_user_id, max(user_id) AS max_user_id
FROM typed WHERE event_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT user_id) >= 2"""

CORRECTION_AUDIT = f"""WITH {LATEST_CTE}
SELECT o.event_id, o.user_id AS old_user_id, n.user_id AS new_user_id, o.event_type AS old_event_type,
       n.event_type AS new_event_type, o.event_ts AS old_event_ts, n.event_ts AS new_event_ts
FROM curated_events o JOIN latest n USING (event_id)
WHERE o.user_id IS DISTINCT FROM n.user_id OR o.event_type IS DISTINCT FROM n.event_type
   OR o.event_ts IS DISTINCT FROM n.event_ts"""

UPSERT_CHANGE_COUNTS = f"""WITH {TYPED_CTE},
run_keys AS (SELECT DISTINCT ingestion_ts, event_id FROM typed WHERE event_id IS NOT NULL),
first_run AS (SELECT event_id, min(ingestion_ts) AS first_run FROM run_keys GROUP BY ALL),
ins AS (SELECT first_run AS ingestion_ts, count(*) AS inserted FROM first_run f
        WHERE NOT EXISTS (SELECT 1 FROM curated_events c WHERE c.event_id = f.event_id) GROUP BY ALL),
per_run AS (SELECT ingestion_ts, count(*) AS batch_keys FROM run_keys GROUP BY ALL),
runs AS (SELECT DISTINCT ingestion_ts FROM event_deliveries)
SELECT r.ingestion_ts, coalesce(batch_keys, 0) AS batch_keys, coalesce(inserted, 0) AS inserted,
       coalesce(batch_keys, 0) - coalesce(inserted, 0) AS updated
FROM runs r LEFT JOIN per_run USING (ingestion_ts) LEFT JOIN ins USING (ingestion_ts)"""

RUN_VOLUME_BY_FILE_DAY = f"""SELECT ingestion_ts,
  CASE WHEN regexp_full_match(substr(n, strpos(n, 'events_') + 7, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND strpos(n, 'events_') > 0
       THEN TRY_CAST(substr(n, strpos(n, 'events_') + 7, 10) AS DATE) END AS file_day,
  count(DISTINCT source_file) AS files, count(*) AS lines
FROM (SELECT *, {_BASE_NAME.format(c='source_file')} AS n FROM event_deliveries) GROUP BY ALL"""

MISMATCHED_HEADERS = """SELECT file_name, header_line,
  CASE WHEN header_line IS NULL THEN 'missing_header'
       WHEN list_sort(string_split(header_line, ',')) = ['event_id', 'event_ts', 'event_type', 'user_id'] THEN 'reordered'
       ELSE 'different' END AS reason
FROM delivery_files
WHERE file_name LIKE '%.csv' AND (header_line IS NULL OR header_line <> 'event_id,user_id,event_type,event_ts')"""

_BRONZE_CURSOR = """(SELECT last_processed FROM ingest_cursors WHERE layer = 'bronze' AND dataset = 'events'
                      ORDER BY run_ts DESC, last_processed DESC LIMIT 1)"""

NEW_FILES = f"""SELECT file_name, file_path FROM delivery_files
WHERE file_name NOT IN (SELECT {_BASE_NAME.format(c='source_file')} FROM event_deliveries)
  AND (file_name > {_BRONZE_CURSOR} OR {_BRONZE_CURSOR} IS NULL)"""

PENDING_FILES = f"""SELECT file_name, landed_ts,
  CASE WHEN {_BRONZE_CURSOR} IS NULL OR file_name > {_BRONZE_CURSOR} THEN 'next_run' ELSE 'needs_backfill' END AS status
FROM delivery_files
WHERE file_name LIKE '%.csv' AND file_path NOT IN (SELECT source_file FROM event_deliveries)"""

MODIFIED_AFTER_INGEST = """SELECT f.file_name, f.modified_ts, r.first_ingestion_ts
FROM delivery_files f JOIN (SELECT source_file, min(ingestion_ts) AS first_ingestion_ts FROM event_deliveries GROUP BY ALL) r
  ON f.file_path = r.source_file
WHERE f.modified_ts > r.first_ingestion_ts"""

FILE_DELIVERY_STATS = f"""SELECT {_BASE_NAME.format(c='r.source_file')} AS file_name, line_count, f.byte_size, f.landed_ts,
  first_ingestion_ts,
  CAST(trunc((epoch_us(first_ingestion_ts) - epoch_us(f.landed_ts)) / 1000000) AS BIGINT) AS wait_seconds
FROM (SELECT source_file, count(*) AS line_count, min(ingestion_ts) AS first_ingestion_ts FROM event_deliveries GROUP BY ALL) r
LEFT JOIN delivery_files f ON f.file_path = r.source_file"""

LATEST_CURSOR = """SELECT layer, dataset, last_processed, run_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY layer, dataset ORDER BY run_ts DESC, last_processed DESC) AS pos
  FROM ingest_cursors) WHERE pos = 1"""

CURSOR_REGRESSIONS = """SELECT layer, dataset, run_ts, last_processed, previous_value,
  CASE WHEN last_processed < previous_value THEN 'backwards' ELSE 'repeated' END AS kind
FROM (SELECT *, lag(last_processed) OVER (PARTITION BY layer, dataset ORDER BY run_ts, last_processed) AS previous_value
      FROM ingest_cursors)
WHERE last_processed <= previous_value"""

UNPROCESSED_RAW_ROWS = """WITH c AS (SELECT TRY_CAST(last_processed AS TIMESTAMPTZ) AS t FROM ingest_cursors
                              WHERE layer = 'silver' AND dataset = 'events' ORDER BY run_ts DESC, last_processed DESC LIMIT 1)
SELECT count(*) AS pending_rows, count(DISTINCT ingestion_ts) AS pending_runs, min(ingestion_ts) AS oldest_pending
FROM event_deliveries WHERE (SELECT t FROM c) IS NULL OR ingestion_ts > (SELECT t FROM c)"""

METRIC_HISTORY = """SELECT * FROM quality_log WHERE layer = 'silver'"""

LATEST_METRICS_PER_LAYER = """SELECT layer, metric_name, metric_value, run_id, run_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY layer, metric_name ORDER BY run_ts DESC, run_id DESC) AS pos
  FROM quality_log) WHERE pos = 1"""

METRIC_WIDE_BY_RUN = """SELECT run_id, max(run_ts) AS run_ts,
  max(metric_value) FILTER (WHERE metric_name = 'rows') AS n_rows,
  max(metric_value) FILTER (WHERE metric_name = 'distinct_event_id') AS distinct_event_id,
  max(metric_value) FILTER (WHERE metric_name = 'duplicate_event_id') AS duplicate_event_id,
  max(metric_value) FILTER (WHERE metric_name = 'null_event_id') AS null_event_id,
  max(metric_value) FILTER (WHERE metric_name = 'null_event_ts') AS null_event_ts,
  max(metric_value) FILTER (WHERE metric_name = 'distinct_event_type') AS distinct_event_type
FROM quality_log WHERE layer = 'bronze' GROUP BY run_id"""

METRIC_DAY_OVER_DAY = f"""SELECT layer, metric_name, log_date, metric_value,
  lag(metric_value) OVER w AS previous_value, metric_value - lag(metric_value) OVER w AS change
FROM (SELECT layer, metric_name, {_UTC_DATE.format(c='run_ts')} AS log_date,
             arg_max(metric_value, (run_ts, run_id)) AS metric_value
      FROM quality_log GROUP BY ALL)
WINDOW w AS (PARTITION BY layer, metric_name ORDER BY log_date)"""

FAILED_RECONCILIATIONS = """SELECT run_id, max(run_ts) AS run_ts,
  max(metric_value) FILTER (WHERE metric_name = 'gold_silver_diff') AS gold_silver_diff,
  max(metric_value) FILTER (WHERE metric_name = 'gold_event_sum') AS gold_event_sum
FROM quality_log WHERE layer = 'gold' GROUP BY run_id
HAVING bool_or((metric_name = 'gold_equals_silver' AND metric_value = 0)
            OR (metric_name = 'gold_silver_diff' AND metric_value <> 0))"""

PROFILE_TABLE = """SELECT * FROM (VALUES
  ('event_id', 'string', (SELECT count(*) - count(event_id) FROM event_deliveries)),
  ('user_id', 'string', (SELECT count(*) - count(user_id) FROM event_deliveries)),
  ('event_type', 'string', (SELECT count(*) - count(event_type) FROM event_deliveries)),
  ('event_ts', 'string', (SELECT count(*) - count(event_ts) FROM event_deliveries)),
  ('ingestion_ts', 'timestamp', (SELECT count(*) - count(ingestion_ts) FROM event_deliveries)),
  ('source_file', 'string', (SELECT count(*) - count(source_file) FROM event_deliveries))
) AS t(column_name, data_type, null_count), (SELECT count(*) AS row_count FROM event_deliveries)"""

QUARANTINE_SUMMARY = f"""SELECT source_file, reason, count(*) AS bad_rows, count(DISTINCT event_id) AS distinct_event_ids
FROM ({QUARANTINE_BAD_ROWS}) GROUP BY ALL"""

CURATED_PROFILE = """SELECT * FROM (VALUES
  ('event_id', 'bigint', (SELECT count(*) - count(event_id) FROM curated_events)),
  ('user_id', 'bigint', (SELECT count(*) - count(user_id) FROM curated_events)),
  ('event_type', 'string', (SELECT count(*) - count(event_type) FROM curated_events)),
  ('event_ts', 'timestamp', (SELECT count(*) - count(event_ts) FROM curated_events)),
  ('ingestion_ts', 'timestamp', (SELECT count(*) - count(ingestion_ts) FROM curated_events))
) AS t(column_name, data_type, null_count), (SELECT count(*) AS row_count FROM curated_events)"""

DUPLICATE_FILE_DELIVERIES = """WITH lines AS (
  SELECT source_file, coalesce('v' || event_id, 'n') || chr(1) || coalesce('v' || user_id, 'n') || chr(1) ||
         coalesce('v' || event_type, 'n') || chr(1) || coalesce('v' || event_ts, 'n') AS line
  FROM event_deliveries),
files AS (SELECT source_file, list(line ORDER BY line) AS all_lines, count(*) AS line_count FROM lines GROUP BY ALL)
SELECT a.source_file AS first_file, b.source_file AS copy_file, a.line_count
FROM files a JOIN files b ON a.all_lines = b.all_lines AND a.source_file < b.source_file"""

PUBLISH_CLEAN_DAILY_COUNTS = f"""SELECT {DAY} AS event_date, event_type, count(*) AS event_count
FROM curated_events WHERE event_ts IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL"""

ADVANCE_CURSOR = f"""WITH current AS ({LATEST_CURSOR}),
fresh AS (
  SELECT 'bronze' AS layer, 'events' AS dataset, max({_BASE_NAME.format(c='source_file')}) AS last_processed FROM event_deliveries
  UNION ALL
  SELECT 'silver', 'events',
         strftime(timezone('UTC', max(ingestion_ts)), '%Y-%m-%d %H:%M:%S') ||
         CASE WHEN microsecond(max(ingestion_ts)) % 1000000 = 0 THEN ''
              ELSE '.' || lpad(CAST(microsecond(max(ingestion_ts)) % 1000000 AS VARCHAR), 6, '0') END
  FROM event_deliveries),
new_rows AS (SELECT layer, dataset, last_processed, TIMESTAMPTZ '2024-04-02 00:00:00+00' AS run_ts FROM fresh
             WHERE last_processed IS NOT NULL)
SELECT * FROM current c WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.layer = c.layer AND n.dataset = c.dataset)
UNION ALL SELECT * FROM new_rows"""

CURSOR_BACKLOG = f"""WITH cur AS ({LATEST_CURSOR}),
bronze_cursor AS (SELECT last_processed AS c FROM cur WHERE layer = 'bronze' AND dataset = 'events'),
silver_cursor AS (SELECT TRY_CAST(last_processed AS TIMESTAMPTZ) AS c FROM cur WHERE layer = 'silver' AND dataset = 'events'),
files AS (SELECT landed_ts FROM delivery_files
          WHERE file_name LIKE '%.csv' AND file_path NOT IN (SELECT source_file FROM event_deliveries)
            AND ((SELECT c FROM bronze_cursor) IS NULL OR file_name > (SELECT c FROM bronze_cursor))),
runs AS (SELECT DISTINCT ingestion_ts FROM event_deliveries
         WHERE (SELECT c FROM silver_cursor) IS NULL OR ingestion_ts > (SELECT c FROM silver_cursor)),
layers AS (
  SELECT 'bronze' AS layer, count(*) AS pending_items, min(landed_ts) AS oldest_pending,
         (SELECT max(landed_ts) FROM delivery_files) AS newest FROM files
  UNION ALL
  SELECT 'silver', count(*), min(ingestion_ts), (SELECT max(ingestion_ts) FROM event_deliveries) FROM runs)
SELECT l.layer, c.last_processed, c.run_ts AS cursor_run_ts, pending_items, oldest_pending,
       coalesce(CAST(floor((epoch_us(newest) - epoch_us(oldest_pending)) / 1000000) AS BIGINT), 0) AS lag_seconds
FROM layers l LEFT JOIN (SELECT * FROM cur WHERE dataset = 'events') c ON c.layer = l.layer"""

CURATED_HISTORY = f"""WITH {TYPED_CTE},
versions AS (
  SELECT event_id, user_id, event_type, event_ts, ingestion_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, ingestion_ts ORDER BY source_file DESC NULLS LAST, event_ts DESC NULLS LAST,
             user_id DESC NULLS LAST, event_type DESC NULLS LAST) AS pos FROM typed WHERE event_id IS NOT NULL) WHERE pos = 1),
states AS (
  SELECT event_id, user_id, event_type, event_ts, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM curated_events
  UNION ALL SELECT event_id, user_id, event_type, event_ts, ingestion_ts FROM versions),
compared AS (
  SELECT *, row_number() OVER w = 1 OR user_id IS DISTINCT FROM lag(user_id) OVER w OR event_type IS DISTINCT FROM lag(event_type) OVER w
         OR event_ts IS DISTINCT FROM lag(event_ts) OVER w AS opens
  FROM states WINDOW w AS (PARTITION BY event_id ORDER BY valid_from NULLS FIRST))
SELECT event_id, user_id, event_type, event_ts, valid_from,
       lead(valid_from) OVER (PARTITION BY event_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM compared WHERE opens"""

# For each run, the versions current just before and just after it.
DAILY_COUNT_REVISIONS = f"""WITH periods AS ({CURATED_HISTORY}), runs AS (SELECT DISTINCT ingestion_ts AS run FROM event_deliveries)
SELECT run AS ingestion_ts, event_date, event_type, old_count, new_count FROM (
  SELECT run, {DAY} AS event_date, event_type,
         count(*) FILTER ((valid_from IS NULL OR valid_from < run) AND (valid_to IS NULL OR valid_to >= run)) AS old_count,
         count(*) FILTER ((valid_from IS NULL OR valid_from <= run) AND (valid_to IS NULL OR valid_to > run)) AS new_count
  FROM periods, runs GROUP BY ALL) WHERE old_count <> new_count"""

USER_SESSIONS = """WITH known AS (SELECT user_id, event_ts FROM curated_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
marked AS (SELECT *, CASE WHEN event_ts - lag(event_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM known
           WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)),
visits AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events FROM visits GROUP BY user_id, visit"""

WEEKLY_RETENTION = """WITH weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', event_ts)) AS DATE) AS week
  FROM curated_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_week, week AS active_week, cohort_size, count(*) AS active_accounts, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size"""

PURCHASE_FUNNEL = f"""WITH e AS (SELECT DISTINCT user_id, event_type, event_ts FROM curated_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
clicks AS (SELECT v.user_id, v.event_ts, min(c.event_ts) AS clicked FROM e v JOIN e c ON c.user_id = v.user_id AND c.event_type = 'click'
           AND c.event_ts > v.event_ts AND c.event_ts <= v.event_ts + INTERVAL 168 HOUR WHERE v.event_type = 'view' GROUP BY ALL),
buys AS (SELECT DISTINCT k.user_id, k.event_ts FROM clicks k JOIN e p ON p.user_id = k.user_id AND p.event_type = 'purchase'
         AND p.event_ts > k.clicked AND p.event_ts <= k.event_ts + INTERVAL 168 HOUR)
SELECT {DAY} AS view_date, count(DISTINCT v.user_id) AS viewers, count(DISTINCT k.user_id) AS clickers, count(DISTINCT b.user_id) AS buyers
FROM e v LEFT JOIN clicks k USING (user_id, event_ts) LEFT JOIN buys b USING (user_id, event_ts) WHERE v.event_type = 'view' GROUP BY ALL"""

METRIC_THRESHOLDS = """WITH judged AS (
  SELECT *, CASE WHEN layer = 'gold' AND metric_name = 'gold_equals_silver' THEN 1 WHEN layer = 'gold' AND metric_name = 'gold_silver_diff' THEN 0 END AS min_value,
         CASE WHEN layer = 'silver' AND metric_name IN ('null_event_id', 'duplicate_event_id') THEN 0
              WHEN layer = 'gold' AND metric_name IN ('null_event_date', 'null_event_type', 'non_positive_event_count', 'gold_silver_diff') THEN 0 END AS max_value
  FROM quality_log),
passing AS (SELECT *, metric_value >= coalesce(min_value, metric_value) AND metric_value <= coalesce(max_value, metric_value) AS passed FROM judged)
SELECT run_id, layer, metric_name, metric_value, run_ts, min_value, max_value, passed, NOT bool_and(passed) OVER (PARTITION BY run_id) AS run_blocked
FROM passing"""

#: The report name each statement checks.
BY_REPORT = {
    "daily_event_counts": DAILY_EVENT_COUNTS,
    "events_per_day": EVENTS_PER_DAY,
    "events_by_type": EVENTS_BY_TYPE,
    "latest_per_key": LATEST_PER_KEY,
    "conformed_events": CONFORMED_EVENTS,
    "future_events": FUTURE_EVENTS,
    "incremental_slice": INCREMENTAL_SLICE,
    "raw_batch_metrics": RAW_BATCH_METRICS,
    "clean_batch_metrics": CLEAN_BATCH_METRICS,
    "uncleaned_batch_metrics": UNCLEANED_BATCH_METRICS,
    "aggregate_metrics": AGGREGATE_METRICS,
    "reconciliation": RECONCILIATION,
    "aggregate_contract_report": AGGREGATE_CONTRACT_REPORT,
    "key_contract_report": KEY_CONTRACT_REPORT,
    "daily_active_users": DAILY_ACTIVE_USERS,
    "events_per_user_day": EVENTS_PER_USER_DAY,
    "top_users_by_events": TOP_USERS_BY_EVENTS,
    "hourly_type_counts": HOURLY_TYPE_COUNTS,
    "daily_type_share": DAILY_TYPE_SHARE,
    "daily_counts_rollup": DAILY_COUNTS_ROLLUP,
    "user_first_last_seen": USER_FIRST_LAST_SEEN,
    "row_preview": ROW_PREVIEW,
    "quarantine_bad_rows": QUARANTINE_BAD_ROWS,
    "unparseable_values": UNPARSEABLE_VALUES,
    "conflicting_copies": CONFLICTING_COPIES,
    "corrections_moving_days": CORRECTIONS_MOVING_DAYS,
    "late_arrivals": LATE_ARRIVALS,
    "invalid_type_breakdown": INVALID_TYPE_BREAKDOWN,
    "type_variants": TYPE_VARIANTS,
    "file_quality_scorecard": FILE_QUALITY_SCORECARD,
    "ingested_files": INGESTED_FILES,
    "raw_high_water_mark": RAW_HIGH_WATER_MARK,
    "hot_key_share": HOT_KEY_SHARE,
    "dedup_ratio_per_day": DEDUP_RATIO_PER_DAY,
    "id_user_conflicts": ID_USER_CONFLICTS,
    "correction_audit": CORRECTION_AUDIT,
    "upsert_change_counts": UPSERT_CHANGE_COUNTS,
    "run_volume_by_file_day": RUN_VOLUME_BY_FILE_DAY,
    "mismatched_headers": MISMATCHED_HEADERS,
    "new_files": NEW_FILES,
    "pending_files": PENDING_FILES,
    "modified_after_ingest": MODIFIED_AFTER_INGEST,
    "file_delivery_stats": FILE_DELIVERY_STATS,
    "latest_cursor": LATEST_CURSOR,
    "cursor_regressions": CURSOR_REGRESSIONS,
    "unprocessed_raw_rows": UNPROCESSED_RAW_ROWS,
    "metric_history": METRIC_HISTORY,
    "latest_metrics_per_layer": LATEST_METRICS_PER_LAYER,
    "metric_wide_by_run": METRIC_WIDE_BY_RUN,
    "metric_day_over_day": METRIC_DAY_OVER_DAY,
    "failed_reconciliations": FAILED_RECONCILIATIONS,
    "profile_table": PROFILE_TABLE,
    "duplicate_file_deliveries": DUPLICATE_FILE_DELIVERIES,
    "publish_clean_daily_counts": PUBLISH_CLEAN_DAILY_COUNTS,
    "advance_cursor": ADVANCE_CURSOR,
    "cursor_backlog": CURSOR_BACKLOG,
    "curated_history": CURATED_HISTORY,
    "daily_count_revisions": DAILY_COUNT_REVISIONS,
    "user_sessions": USER_SESSIONS,
    "weekly_retention": WEEKLY_RETENTION,
    "purchase_funnel": PURCHASE_FUNNEL,
    "metric_thresholds": METRIC_THRESHOLDS,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "curated_profile": CURATED_PROFILE,
    "keyed_upsert": CURATED_AFTER_UPSERT,
    "curate_new_rows": CURATED_AFTER_UPSERT,
    "rerun_after_stop": CURATED_AFTER_UPSERT,
    "replay_batches_in_order": CURATED_AFTER_UPSERT,
    "stream_ingest_and_curate": CURATED_AFTER_UPSERT,
    "daily_counts_incremental": DAILY_COUNTS_AFTER_UPSERT,
    "stream_daily_counts": DAILY_EVENT_COUNTS,
    "stream_raw_batch_metrics": RAW_BATCH_METRICS,
    "stream_quarantine": QUARANTINE_BAD_ROWS,
    "refresh_daily_counts": f"WITH {_GOLD_OF_CURATED} SELECT * FROM gold",
}
