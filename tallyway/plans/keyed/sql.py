"""The keyed-table queries' results, stated as plainly as possible in DuckDB's SQL. Tests compare the two."""

_VERSIONS = """
versions AS (
    SELECT row_key, col_family, qualifier, ts, last(cell_value ORDER BY call_id) AS cell_value,
           row_number() OVER (PARTITION BY row_key, col_family, qualifier ORDER BY ts DESC)::INT AS version_no
    FROM cell_calls WHERE op = 'put' AND col_family IS NOT NULL AND qualifier IS NOT NULL
    GROUP BY row_key, col_family, qualifier, ts
)"""

KEYED_BULK_LOAD = """
WITH latest AS (
    SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM text_lines
    WHERE folder = 'fruit' AND len(f) >= 3 AND f[1] <> ''
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_id DESC) = 1
)
SELECT f[1] AS row_key, 'info' AS col_family, 'name' AS qualifier, f[2] AS cell_value FROM latest
UNION ALL SELECT f[1], 'info', 'color', f[3] FROM latest
"""

CELL_VERSION_MERGE = f"WITH {_VERSIONS} FROM versions WHERE version_no <= 2"

# Replays each cell's calls one by one on a list of its versions, newest first.
CELL_DELETES_APPLY = """
WITH histories AS (
    SELECT cell.*, list([{'op': op, 'ts': ts, 'cell_value': cell_value}] ORDER BY ts, call_id) AS calls
    FROM (SELECT DISTINCT row_key, col_family, qualifier FROM cell_calls WHERE col_family || qualifier IS NOT NULL) cell
    JOIN (SELECT DISTINCT * FROM cell_calls) call USING (row_key)
    WHERE op = 'delete_row' OR cell.col_family = call.col_family AND (
        op = 'delete_family' OR cell.qualifier = call.qualifier AND op IN ('put', 'delete_version', 'delete_column'))
    GROUP BY ALL
),
replayed AS (
    SELECT *, list_reduce(calls, lambda kept, call: CASE
        WHEN call[1].op = 'put' THEN call || if(kept[1].ts = call[1].ts, kept[2:], kept)
        WHEN call[1].op = 'delete_version' THEN kept[2:] ELSE kept[:0] END, calls[1][:0]) AS kept
    FROM histories
)
SELECT row_key, col_family, qualifier, version.ts, version.cell_value, version_no::INT AS version_no
FROM replayed, unnest(kept) WITH ORDINALITY v(version, version_no)
"""

CELL_VERSION_LOOKUP = f"""
WITH {_VERSIONS}
SELECT DISTINCT call_id, v.* FROM cell_calls get JOIN versions v USING (row_key)
WHERE op = 'get' AND version_no <= 5
  AND coalesce(get.col_family = v.col_family, true) AND coalesce(get.qualifier = v.qualifier, true)
"""

LATEST_ROWS = f"""
WITH {_VERSIONS}
SELECT row_key,
       max(cell_value) FILTER (col_family = 'info' AND qualifier = 'name') AS info_name,
       max(cell_value) FILTER (col_family = 'info' AND qualifier = 'color') AS info_color,
       max(cell_value) FILTER (col_family = 'info' AND qualifier = 'note') AS info_note,
       max(cell_value) FILTER (col_family = 'stat' AND qualifier = 'visits') AS stat_visits,
       max(cell_value) FILTER (col_family = 'stat' AND qualifier = 'score') AS stat_score,
       count(*) AS cell_count, max(ts) AS last_ts
FROM versions WHERE version_no = 1 GROUP BY ALL
"""

KEY_RANGE_SCAN = f"""
WITH {_VERSIONS}
SELECT * EXCLUDE (version_no) FROM versions WHERE version_no = 1 AND row_key >= 'dev_' AND row_key < 'dev|'
"""

KEYED_TABLE_SYNC = f"""
SELECT * EXCLUDE (version_no), count(*) OVER (PARTITION BY row_key, col_family, qualifier) AS version_count
FROM ({CELL_DELETES_APPLY}) QUALIFY version_no = 1
"""
