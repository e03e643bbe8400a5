"""DuckDB batch SQL equivalents of the streaming queries. Tests compare them with the final streaming results."""

_WORDS = """
SELECT arrived_at, unnest(string_split(rtrim(record_value, ' '), ' ')) AS word
FROM topic_records WHERE topic = 'words' AND NOT regexp_full_match(record_value, ' +')
"""


def _assign_windows(source_sql: str, length: int, slide: int) -> str:
    return f"""(
    SELECT *, time_bucket(INTERVAL {slide} SECOND, arrived_at) - to_seconds(back) AS window_start,
           window_start + INTERVAL {length} SECOND AS window_end
    FROM ({source_sql}), range(0, {length}, {slide}) slides(back))"""


_SPEEDS = """
SELECT arrived_at, split_part(record_value, chr(9), 2) AS monitor_id, split_part(record_value, chr(9), 6) AS speed
FROM topic_records WHERE topic = 'road' AND monitor_id <> '' AND regexp_full_match(speed, '-?[0-9]{1,9}')
"""

_NUMBERS = "FROM topic_records WHERE topic = 'numbers' AND regexp_full_match(record_value, '-?[0-9]{1,12}')"

STREAM_MONITOR_SPEED = f"""
SELECT window_start, window_end, monitor_id, count(*) AS car_count,
       (sum(speed::BIGINT) // count(*))::BIGINT AS avg_speed
FROM {_assign_windows(_SPEEDS, 300, 5)} GROUP BY ALL
"""

STREAM_WATCHLIST = """
SELECT road.partition_no, road.record_offset, road.arrived_at, edit.record_key AS car, edit.record_value AS reason,
       road.record_value
FROM topic_records road JOIN topic_records edit ON edit.record_key = string_split(road.record_value, chr(9))[4]
WHERE road.topic = 'road' AND edit.topic = 'watchlist'
  AND edit.arrived_at < time_bucket(INTERVAL 5 SECOND, road.arrived_at) + INTERVAL 5 SECOND
QUALIFY reason IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY road.partition_no, road.record_offset
    ORDER BY edit.arrived_at DESC, edit.partition_no DESC, edit.record_offset DESC)
"""

STREAM_WORD_COUNT = f"SELECT window_start, window_end, word, count(*) AS n FROM {_assign_windows(_WORDS, 3, 3)} GROUP BY ALL"

STREAM_SLIDING_WORD_COUNT = f"""
SELECT window_start, window_end, word, count(*) AS n FROM {_assign_windows(_WORDS, 6, 3)} GROUP BY ALL
"""

STREAM_RUNNING_WORD_COUNT = f"SELECT word, count(*) AS n FROM ({_WORDS}) GROUP BY ALL"

STREAM_BATCH_SUM = f"""
SELECT window_start, window_end, count(*) AS record_count, sum(record_value::BIGINT)::BIGINT AS total
FROM {_assign_windows(_NUMBERS, 5, 5)} GROUP BY ALL
"""

STREAM_RESUMABLE_INGEST = "FROM topic_records"

STREAM_HOURLY_ACTIVITY = """
SELECT date_trunc('hour', epoch_ms(s_time)) AS hour_start, platform, count(DISTINCT row_key) AS pv,
       count(DISTINCT u_ud) AS active_users
FROM eventlog, unnest(['all', coalesce(pl, 'unknown')]) labels(platform) WHERE en = 'e_pv' GROUP BY ALL
"""

STREAM_VISITOR_SESSIONS = """
WITH gaps AS (
    SELECT *, s_time - lag(s_time) OVER (PARTITION BY u_ud ORDER BY s_time) AS gap FROM eventlog WHERE u_ud IS NOT NULL
)
SELECT u_ud, min(s_time) AS start_ms, max(s_time) AS end_ms, count(*) AS event_count,
       count(*) FILTER (en = 'e_pv') AS page_views
FROM (SELECT *, count(*) FILTER (gap > 360000) OVER (PARTITION BY u_ud ORDER BY s_time) AS session FROM gaps)
GROUP BY u_ud, session
"""

STREAM_ORDER_PAYMENTS = """
SELECT row_key, oid, s_time AS requested_ms,
       (SELECT min(s_time) FROM eventlog payment
        WHERE en = 'e_cs' AND payment.oid = request.oid
          AND payment.s_time - request.s_time BETWEEN 0 AND 3600000) AS paid_ms
FROM eventlog request WHERE en = 'e_crt' AND oid IS NOT NULL
"""

CONSUME_FROM_OFFSETS = """
WITH commits AS (
    SELECT record_key AS consumer,
           last(record_value ORDER BY arrived_at, partition_no, record_offset)::BIGINT AS committed
    FROM topic_records WHERE topic = 'offsets' AND regexp_full_match(record_value, '[0-9]{1,18}') GROUP BY record_key
)
SELECT partition_no, record_offset, record_key, record_value, coalesce(committed, 0) AS start_offset,
       max(record_offset) OVER (PARTITION BY partition_no) + 1 AS next_offset
FROM topic_records LEFT JOIN commits ON consumer = 'archive:road:' || partition_no
WHERE topic = 'road' AND record_offset >= start_offset
"""
