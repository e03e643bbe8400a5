"""The text-file queries' results, stated as plainly as possible in DuckDB's SQL. Tests compare the two."""

WORD_COUNT = r"""
WITH lines AS (
    SELECT unnest(string_split(regexp_replace(regexp_replace(text, '\r\n?', chr(10), 'g'), '\n$', ''), chr(10))) AS line
    FROM documents WHERE text <> ''
)
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM lines WHERE NOT regexp_full_match(line, ' +'))
GROUP BY ALL
"""

WEB_LOG_CLEAN = "SELECT line FROM text_lines WHERE folder = 'web' AND len(string_split(rtrim(line, ' '), ' ')) > 11"

PHONE_FLOW_TOTALS = """
SELECT f[2] AS phone, sum(f[-3]::BIGINT)::BIGINT AS up_bytes, sum(f[-2]::BIGINT)::BIGINT AS down_bytes,
       up_bytes + down_bytes AS total_bytes
FROM (SELECT string_split(rtrim(line, chr(9)), chr(9)) AS f FROM text_lines WHERE folder = 'phone')
WHERE len(f) >= 5 AND f[2] <> '' AND regexp_full_match(f[-3], '-?[0-9]{1,12}')
    AND regexp_full_match(f[-2], '-?[0-9]{1,12}')
GROUP BY phone
"""

PHONE_FLOW_BY_PREFIX = f"""
SELECT *, CASE phone[:3] WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2 WHEN '139' THEN 3 ELSE 4 END AS bucket_no
FROM ({PHONE_FLOW_TOTALS})
"""

PHONE_FLOW_SORTED = f"""
SELECT *, row_number() OVER (ORDER BY total_bytes DESC, phone) AS rank_no FROM ({PHONE_FLOW_TOTALS})
"""

PROVINCE_TOP_ADS = """
SELECT f[2] AS province, f[5] AS ad, count(*) AS click_count,
       row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, ad)::INT AS rank_no
FROM (SELECT string_split(rtrim(line, ' '), ' ') AS f FROM text_lines WHERE folder = 'ads')
WHERE len(f) >= 5 GROUP BY province, ad QUALIFY rank_no <= 3
"""

UNPACK_RECORDS = """
WITH entries AS (
    SELECT line_id, place, entry, split_part(entry, '=', 2) AS value,
           if(regexp_full_match(entry, '[^=]+=[^=]+'), split_part(entry, '=', 1), NULL) AS usable_key,
           if(row_number() OVER (PARTITION BY line_id, usable_key ORDER BY place) = 1, usable_key, NULL) AS key
    FROM text_lines, unnest(string_split(line, '|')) WITH ORDINALITY e(entry, place) WHERE folder = 'packed'
)
SELECT line_id, max(value) FILTER (key = 'monitorId') AS monitor_id, max(value) FILTER (key = 'cameraId') AS camera_id,
       max(value) FILTER (key = 'status') AS status, max(value) FILTER (key = 'firmware') AS firmware,
       string_agg(if(key = 'status', 'status=checked', entry), '|' ORDER BY place) AS repacked
FROM entries GROUP BY ALL
"""
