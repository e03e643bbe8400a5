"""The clickstream queries' results, stated as plainly as possible in DuckDB's SQL. Tests compare the two."""

_TRIM_PATTERN = "'^[\\x00-\\x20]+|[\\x00-\\x20]+$'"

# DuckDB refuses invalid UTF-8, so escapes are cut into characters first: whole sequences, then broken ones.
_UTF8_CONTINUATION = "%[89ab][0-9a-f]"
_UTF8_THREE_BYTE_PREFIX = (
    f"(?:%e0%[ab][0-9a-f]|%ed%[89][0-9a-f]|%e[1-9a-cef]{_UTF8_CONTINUATION})"
)
_UTF8_FOUR_BYTE_PREFIX = (
    f"(?:%f0%[9ab][0-9a-f]|%f[1-3]{_UTF8_CONTINUATION}|%f4%8[0-9a-f])"
)
_VALID_UTF8 = f"[^%]+|%[0-7][0-9a-f]|%(?:c[2-9a-f]|d[0-9a-f]){_UTF8_CONTINUATION}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"
_INVALID_UTF8 = (
    f"{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION})?|%.."
)

_PARSED = f"""
fields AS (
    SELECT line_id, log_day,
           string_split(regexp_replace(regexp_replace(line, {_TRIM_PATTERN}, '', 'g'), '(\\^A)+$', ''), '^A') AS f,
           regexp_replace(f[2], {_TRIM_PATTERN}, '', 'g') AS seconds
    FROM access_log
),
pieces AS (
    SELECT line_id, place, split_part(piece, '=', 1) AS param_name, piece[instr(piece, '=') + 1:] AS encoded
    FROM fields, unnest(string_split(f[4][instr(f[4], '?') + 1:], '&')) WITH ORDINALITY p(piece, place)
    WHERE len(f) = 4 AND contains(f[4], '?') AND contains(piece, '=')
),
decoded AS (
    SELECT *, array_to_string(list_transform(
        regexp_extract_all(replace(encoded, '+', ' '), '(?i){_VALID_UTF8}|{_INVALID_UTF8}'),
        lambda part: if(regexp_full_match(part, '(?i){_VALID_UTF8}'), url_decode(part), chr(65533))), '') AS param_value
    FROM pieces WHERE regexp_full_match(encoded, '([^%]|%[0-9A-Fa-f]{{2}})*')
),
params AS MATERIALIZED (
    SELECT line_id, param_name, arg_max(param_value, place) AS param_value FROM decoded
    WHERE regexp_matches(param_name, '[^\\x00-\\x20]') AND regexp_matches(param_value, '[^\\x00-\\x20]') GROUP BY ALL
),
judged AS (
    SELECT *, CASE WHEN len(f) <> 4 THEN 'fields' WHEN NOT contains(f[4], '?') THEN 'query'
                   WHEN NOT regexp_full_match(seconds, '[0-9]{{1,10}}([.][0-9]+)?') THEN 'time'
                   WHEN coalesce(p['en'], '') NOT IN ('e_l', 'e_pv', 'e_crt', 'e_cs', 'e_cr', 'e_e') THEN 'event'
              END AS reject_reason
    FROM fields
    LEFT JOIN (SELECT line_id, map_from_entries(list((param_name, param_value))) AS p FROM params GROUP BY ALL)
    USING (line_id)
),
accepted AS MATERIALIZED (
    SELECT line_id, log_day, p, p['en'] AS en, nullif(regexp_replace(f[1], {_TRIM_PATTERN}, '', 'g'), '') AS ip,
           (try_cast(regexp_extract(seconds, '[0-9]+([.][0-9]{{1,3}})?') AS DECIMAL(20, 3)) * 1000)::BIGINT AS s_time
    FROM judged WHERE reject_reason IS NULL
)"""

_AGENTS = """
winners AS (
    SELECT agent, ua_rules.* FROM (SELECT DISTINCT p['b_iev'] AS agent FROM accepted)
    JOIN ua_rules ON regexp_matches(agent, match_regex)
    QUALIFY row_number() OVER (PARTITION BY agent, kind ORDER BY priority, rule_id) = 1
),
agents AS (
    SELECT line_id,
           if(p['b_iev'] IS NULL, NULL, coalesce(b.family_name, 'unknown')) AS browser,
           nullif(regexp_extract(b.agent, b.version_regex, 1), '') AS browser_v,
           if(p['b_iev'] IS NULL, NULL, coalesce(o.family_name, 'unknown')) AS os,
           if(p['b_iev'] IS NOT NULL AND o.rule_id IS NULL, 'unknown', o.full_name) AS os_v
    FROM accepted
    LEFT JOIN (FROM winners WHERE kind = 'browser') b ON b.agent = p['b_iev']
    LEFT JOIN (FROM winners WHERE kind = 'os') o ON o.agent = p['b_iev']
)"""

_REGIONS = """
ruled AS (
    SELECT ip_start, trim(place, ' ') AS t, t[4:] AS rest, rest[:instr(rest, '区')] AS district,
           t[instr(t, '省') + 1:] AS after_province,
           CASE WHEN t = '局域网' THEN 1 WHEN instr(t, '省') > 1 THEN 2 WHEN t[:2] = '内蒙' THEN 3
                WHEN t[:2] IN ('广西', '西藏', '宁夏', '新疆') THEN 4
                WHEN t[:2] IN ('上海', '北京', '天津', '重庆') THEN 5
                WHEN t[:2] IN ('香港', '澳门') THEN 6 END AS rule
    FROM ip_ranges
),
regions AS (
    SELECT ip_start, if(rule IS NULL, 'unknown', '中国') AS country,
           CASE rule WHEN 1 THEN '上海市' WHEN 2 THEN t[:instr(t, '省')] WHEN 3 THEN '内蒙古自治区' WHEN 4 THEN t[:2]
                     WHEN 5 THEN t[:2] || '市' WHEN 6 THEN t[:2] || '特别行政区' ELSE 'unknown' END AS province,
           CASE WHEN rule = 2 AND instr(after_province, '市') > 0 THEN after_province[:instr(after_province, '市')]
                WHEN rule = 3 AND instr(rest, '市') > 1 THEN rest[:instr(rest, '市')]
                WHEN rule = 4 AND instr(t[3:], '市') > 1 THEN t[3:][:instr(t[3:], '市')]
                WHEN rule = 5 AND length(district) > 1 AND right(district, 2) NOT IN ('校区', '小区') THEN district
                WHEN rule = 5 AND instr(rest, '县') > 1 THEN rest[:instr(rest, '县')]
                ELSE 'unknown' END AS city
    FROM ruled
)"""


def _ip_range_ctes(table: str) -> str:
    return f"""
    addresses AS (
        SELECT DISTINCT ip, list_transform(string_split(ip, '.'), lambda octet: try_cast(octet AS BIGINT)) AS o
        FROM {table} WHERE regexp_full_match(ip, '[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}')
    ),
    hits AS (
        SELECT ip, max(ip_start) AS ip_start
        FROM (SELECT ip, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS number FROM addresses
            WHERE list_max(o) < 256)
        JOIN ip_ranges ON number BETWEEN ip_start AND ip_end GROUP BY ip
    )"""


def _latest_value_expr(column: str, value: str | None = None) -> str:
    value = value or column
    return f"last({value} ORDER BY log_day, line_id) FILTER ({value} IS NOT NULL) AS {column}"


def _latest_parameter_exprs(names: str) -> str:
    return ", ".join(_latest_value_expr(name, f"p['{name}']") for name in names.split())


# DuckDB has no CRC-32, so the row key's checksum is worked out bit by bit.
_LOADED = f"""{_PARSED}, {_AGENTS}, {_REGIONS}, {_ip_range_ctes("accepted")},
keyed AS MATERIALIZED (
    SELECT *, coalesce(p['u_mid'], p['u_id']) AS u_mid, hex(concat(p['u_ud'], u_mid, en)) AS digits,
           list_transform(range(4 * length(digits)),
               lambda bit: ('0x' || digits[bit // 8 * 2 + 1:bit // 8 * 2 + 2])::BIGINT >> (bit % 8) & 1) AS bits,
           list_reduce(bits, lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384), 4294967295) AS crc,
           s_time || '_' || xor(crc, 4294967295) % 100000000 AS row_key
    FROM accepted JOIN agents USING (line_id) LEFT JOIN hits USING (ip) LEFT JOIN regions USING (ip_start)
),
attributes AS (
    SELECT row_key, string_agg(param_name || '=' || param_value, '&' ORDER BY param_name) AS kv
    FROM (SELECT row_key, param_name, {_latest_value_expr("param_value")}
          FROM keyed JOIN params USING (line_id) WHERE starts_with(param_name, 'kv_') GROUP BY row_key, param_name)
    GROUP BY ALL
),
loaded AS (
    SELECT row_key, epoch_ms(s_time)::DATE AS event_day, s_time, {_latest_value_expr("ip")},
           {_latest_parameter_exprs("en ver pl sdk u_ud")}, {_latest_value_expr("u_mid")},
           {_latest_parameter_exprs("u_sd c_time l b_rst p_url p_ref tt oid")}, {_latest_value_expr("o_name", "p['on']")},
           {_latest_parameter_exprs("cua cut pt ca ac du")}, any_value(kv) AS kv,
           {", ".join(map(_latest_value_expr, ("os", "os_v", "browser", "browser_v")))},
           {", ".join(_latest_value_expr(name, f"coalesce({name}, 'unknown')") for name in ("country", "province", "city"))}
    FROM keyed LEFT JOIN attributes USING (row_key) GROUP BY row_key, s_time
)"""


def _platform_rollup_ctes(table: str = "eventlog") -> str:
    return f"""
    dated AS (SELECT *, epoch_ms(s_time)::DATE AS stat_day FROM {table}),
    by_platform AS (SELECT *, 'all' AS platform FROM dated UNION SELECT *, coalesce(pl, 'unknown') FROM dated)"""


_BY_BROWSER = f"""{_platform_rollup_ctes()},
named AS (
    SELECT * REPLACE (coalesce(browser, 'unknown') AS browser,
                      if(browser IS NULL OR browser_v IS NULL, 'unknown', browser_v) AS browser_v) FROM by_platform
),
by_browser AS (
    FROM named UNION SELECT * REPLACE ('all' AS browser_v) FROM named
    UNION SELECT * REPLACE ('' AS browser, '' AS browser_v) FROM named
)"""

_PERIODS = """(VALUES ('year', date_trunc('year', stat_day)::DATE), ('season', date_trunc('quarter', stat_day)::DATE),
    ('month', date_trunc('month', stat_day)::DATE), ('week', stat_day - dayofweek(stat_day)::INT), ('day', stat_day))
    periods(grain, calendar)"""

_DAILY_SESSIONS = """
daily_sessions AS (
    SELECT stat_day, u_sd, count(*) AS views, first(p_ref ORDER BY s_time, row_key) AS referrer
    FROM dated WHERE en = 'e_pv' GROUP BY stat_day, u_sd
)"""

_VISIT_COUNTS = """count(DISTINCT u_ud) AS active_users, count(DISTINCT u_sd) AS sessions,
       count(DISTINCT u_sd) FILTER (views = 1) AS bounce_sessions"""


def _count_distinct_by_browser(metric: str, counted: str, condition: str) -> str:
    return f"""
    WITH {_BY_BROWSER}
    SELECT stat_day, platform, browser, browser_v, count(DISTINCT {counted}) AS {metric}
    FROM by_browser WHERE {counted} IS NOT NULL AND {condition} GROUP BY ALL
    """


ACCESS_LOG_VALIDATE = f"""
WITH {_PARSED} SELECT line_id, ip, s_time, en, reject_reason FROM judged LEFT JOIN accepted USING (line_id)
"""

ACCESS_LOG_COUNTS = f"""
WITH {_PARSED}
SELECT log_day, count(*) AS input_lines, count(*) FILTER (reject_reason IS NULL) AS output_lines,
       count(reject_reason) AS filtered_lines
FROM judged GROUP BY ALL
"""

QUERY_PARAM_EXPAND = f"WITH {_PARSED} FROM params"

USER_AGENT_CLASSIFY = f"WITH {_PARSED}, {_AGENTS} FROM agents"

IP_GEOLOCATE = f"""
WITH {_ip_range_ctes("eventlog")}
SELECT *, trim(concat(place, ' ', area), ' ') AS address
FROM (SELECT row_key, ip, if(ip_start IS NULL, '未知国家', place) AS place,
       if(ip_start IS NULL, '未知地区', area) AS area
      FROM eventlog LEFT JOIN hits USING (ip) LEFT JOIN ip_ranges USING (ip_start))
"""

IP_RANGE_REGIONS = f"WITH {_REGIONS} FROM regions"

IP_RANGE_SEARCH = """
SELECT concat_ws('.', ip_start // 16777216, ip_start // 65536 % 256, ip_start // 256 % 256, ip_start % 256) AS start_ip,
       concat_ws('.', ip_end // 16777216, ip_end // 65536 % 256, ip_end // 256 % 256, ip_end % 256) AS end_ip,
       place, area
FROM ip_ranges WHERE contains(place, '学院') OR contains(area, '学院')
"""

DATABASE_RANGE_READ = "FROM ip_ranges WHERE ip_start BETWEEN 167772160 AND 184549375"

EVENTLOG_ETL = f"WITH {_LOADED} FROM loaded"

RAW_LOG_TO_KPIS = f"""
WITH {_LOADED}, {_platform_rollup_ctes("loaded")}
SELECT stat_day, platform, count(DISTINCT u_ud) FILTER (en = 'e_l') AS new_install_users,
       count(DISTINCT u_ud) FILTER (en = 'e_pv') AS active_users,
       count(DISTINCT u_mid) FILTER (en = 'e_pv' AND pl IS NOT NULL) AS active_members
FROM by_platform GROUP BY ALL HAVING new_install_users + active_users + active_members > 0
"""

NEW_INSTALL_USER_JOB = _count_distinct_by_browser(
    "new_install_users", "u_ud", "en = 'e_l'"
)

ACTIVE_USER_JOB = _count_distinct_by_browser("active_users", "u_ud", "en = 'e_pv'")

ACTIVE_MEMBER_JOB = _count_distinct_by_browser(
    "active_members", "u_mid", "en = 'e_pv' AND pl IS NOT NULL"
)

NEW_MEMBER_JOB = _count_distinct_by_browser(
    "new_members",
    "u_mid",
    "stat_day = (SELECT min(stat_day) FROM dated WHERE dated.u_mid = by_browser.u_mid)",
)

SESSION_STATS = f"""
WITH {_BY_BROWSER}
SELECT stat_day, platform, browser, browser_v, count(*) AS sessions, (sum(span) // 1000)::BIGINT AS sessions_length
FROM (SELECT stat_day, platform, browser, browser_v, u_sd, max(s_time) - min(s_time) AS span
      FROM by_browser WHERE u_sd IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

BROWSER_PAGEVIEWS = _count_distinct_by_browser(
    "pv", "row_key", "en = 'e_pv' AND browser <> ''"
)

HOURLY_STATS = f"""
WITH {_platform_rollup_ctes()},
hours AS (SELECT *, hour(epoch_ms(s_time)) AS h FROM by_platform),
kpis AS (
    SELECT stat_day, platform, h, 'hourly_active_user' AS kpi, count(DISTINCT u_ud) FILTER (en = 'e_pv') AS n
    FROM hours GROUP BY ALL
    UNION ALL SELECT stat_day, platform, h, 'hourly_sessions', count(DISTINCT u_sd) FROM hours GROUP BY ALL
    UNION ALL SELECT stat_day, platform, h, 'hourly_sessions_length', sum(span) FILTER (u_sd IS NOT NULL) // 1000
    FROM (SELECT stat_day, platform, h, u_sd, max(s_time) - min(s_time) AS span FROM hours GROUP BY ALL) GROUP BY ALL
)
SELECT stat_day, platform, kpi,
       {", ".join(f"coalesce(sum(n) FILTER (h = {hour}), 0)::BIGINT AS hour_{hour:02d}" for hour in range(24))}
FROM kpis GROUP BY stat_day, platform, kpi
"""

LOCATION_STATS = f"""
WITH {_platform_rollup_ctes()}, {_DAILY_SESSIONS},
cities AS (
    SELECT stat_day, platform, coalesce(country, 'unknown') AS country, coalesce(province, 'unknown') AS province,
           coalesce(city, 'unknown') AS city, u_ud, u_sd, views
    FROM by_platform LEFT JOIN daily_sessions USING (stat_day, u_sd) WHERE en = 'e_pv'
)
SELECT stat_day, platform, country, province, city, {_VISIT_COUNTS}
FROM (FROM cities UNION SELECT * REPLACE ('all' AS city) FROM cities
      UNION SELECT * REPLACE ('all' AS province, 'all' AS city) FROM cities)
GROUP BY ALL
"""

INBOUND_STATS = f"""
WITH {_platform_rollup_ctes()}, {_DAILY_SESSIONS}
SELECT stat_day, platform,
       coalesce(nullif(translate(regexp_extract(referrer, '^[Hh][Tt][Tt][Pp][Ss]?://([^/:?#]*)', 1),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), 'direct') AS source_host,
       {_VISIT_COUNTS}
FROM by_platform JOIN daily_sessions USING (stat_day, u_sd) WHERE en = 'e_pv' GROUP BY ALL
"""

STATS_USER_UPSERT = f"""
WITH {_platform_rollup_ctes()}
SELECT stat_day, platform, nullif(count(DISTINCT u_ud) FILTER (en = 'e_l'), 0) AS new_install_users,
       nullif(count(DISTINCT u_ud) FILTER (en = 'e_pv'), 0) AS active_users,
       if(bool_or(en = 'e_pv' AND hour(epoch_ms(s_time)) < 12), stat_day, stat_day + 1) AS created
FROM by_platform WHERE en IN ('e_l', 'e_pv') AND u_ud IS NOT NULL GROUP BY stat_day, platform
"""

MEMBER_REGISTRY_MERGE = """
SELECT u_mid AS member_id, epoch_ms(min(s_time))::DATE AS created, epoch_ms(max(s_time))::DATE AS last_visit_date
FROM eventlog WHERE u_mid IS NOT NULL GROUP BY ALL
"""

DATE_DIMENSION = f"""
SELECT DISTINCT grain, calendar, year(calendar)::INT AS year_no,
       if(grain = 'year', 0, quarter(calendar))::INT AS season_no,
       if(grain IN ('year', 'season'), 0, month(calendar))::INT AS month_no,
       CASE WHEN grain NOT IN ('week', 'day') THEN 0
            WHEN year(calendar + (6 - dayofweek(calendar))::INT) > year(calendar) THEN 53
            ELSE (dayofyear(calendar + (6 - dayofweek(calendar))::INT) + 6) // 7 END::INT AS week_no,
       if(grain = 'day', day(calendar), 0)::INT AS day_no
FROM (SELECT DISTINCT epoch_ms(s_time)::DATE AS stat_day FROM eventlog), {_PERIODS}
"""

ACTIVE_USERS_BY_PERIOD = f"""
WITH {_platform_rollup_ctes()}
SELECT grain, calendar, platform, count(DISTINCT u_ud) AS active_users,
       count(DISTINCT u_mid) FILTER (pl IS NOT NULL) AS active_members
FROM by_platform, {_PERIODS} WHERE en = 'e_pv' GROUP BY ALL
"""

EVENT_FIELD_AUDIT = """
SELECT en, field_name, count(row_key) AS checked,
       count(row_key) - count(CASE field_name WHEN 'oid' THEN oid WHEN 'cut' THEN cut WHEN 'pt' THEN pt
           WHEN 'ca' THEN ca WHEN 'ac' THEN ac WHEN 'u_mid' THEN u_mid
           ELSE if(regexp_full_match(cua, '-?[0-9]+([.][0-9]+)?'), cua, NULL) END) AS violations
FROM (VALUES ('e_crt', 'oid'), ('e_crt', 'cut'), ('e_crt', 'pt'), ('e_crt', 'cua'), ('e_e', 'ca'), ('e_e', 'ac'),
             ('e_cs', 'oid'), ('e_cs', 'u_mid'), ('e_cr', 'oid'), ('e_cr', 'u_mid')) rules(en, field_name)
LEFT JOIN eventlog USING (en) GROUP BY en, field_name
"""

ORDER_REVENUE = """
WITH first_requests AS (
    SELECT epoch_ms(s_time)::DATE AS stat_day, coalesce(cut, 'unknown') AS currency,
           coalesce(pt, 'unknown') AS payment_type,
           if(regexp_full_match(cua, '-?[0-9]{1,9}([.][0-9]+)?'), try_cast(cua AS DECIMAL(18, 2)), 0) AS amount,
           EXISTS (FROM eventlog p WHERE p.oid = r.oid AND p.en = 'e_cs') AS paid,
           EXISTS (FROM eventlog p WHERE p.oid = r.oid AND p.en = 'e_cr') AS refunded
    FROM eventlog r WHERE en = 'e_crt' AND oid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY oid ORDER BY s_time, row_key) = 1
)
SELECT stat_day, currency, payment_type, count(*) AS order_count, sum(amount)::DECIMAL(18, 2) AS order_amount,
       count(*) FILTER (paid) AS paid_count, sum(if(paid, amount, 0))::DECIMAL(18, 2) AS paid_amount,
       count(*) FILTER (refunded) AS refund_count, sum(if(refunded, amount, 0))::DECIMAL(18, 2) AS refund_amount
FROM first_requests GROUP BY ALL
"""

CUSTOM_EVENT_STATS = """
WITH custom AS (FROM eventlog WHERE en = 'e_e' AND ca IS NOT NULL AND ac IS NOT NULL),
attributes AS (
    SELECT row_key, 'all' AS attribute_name, 'all' AS attribute_value FROM custom
    UNION SELECT row_key, pair.k, pair.v FROM custom, unnest(kv) pairs(pair) WHERE pair.k || pair.v IS NOT NULL
)
SELECT ca, ac, attribute_name, attribute_value, count(*) AS event_count, count(DISTINCT u_ud) AS visitors,
       avg(try_cast(du AS BIGINT)) FILTER (regexp_full_match(du, '[0-9]{1,9}')) AS avg_duration
FROM custom JOIN attributes USING (row_key) GROUP BY ALL
"""

SESSIONIZE_EVENTS = """
SELECT row_key, u_ud, s_time,
       1 + count(*) FILTER (gap > 360000) OVER (PARTITION BY u_ud ORDER BY s_time, row_key) AS session_no,
       gap IS NULL AS is_first_visit
FROM (SELECT *, s_time - lag(s_time) OVER (PARTITION BY u_ud ORDER BY s_time, row_key) AS gap
      FROM eventlog WHERE u_ud IS NOT NULL)
"""

VISITOR_RETENTION = """
WITH cohorts AS (
    SELECT u_ud, epoch_ms(min(s_time))::DATE AS cohort_day, count(*) OVER (PARTITION BY cohort_day) AS cohort_size
    FROM eventlog WHERE en = 'e_l' AND u_ud IS NOT NULL GROUP BY u_ud
)
SELECT cohort_day, (epoch_ms(s_time)::DATE - cohort_day)::INT AS day_offset, cohort_size,
       count(DISTINCT u_ud) AS retained, retained / cohort_size AS retention
FROM eventlog JOIN cohorts USING (u_ud) WHERE en = 'e_pv' AND day_offset >= 0
GROUP BY cohort_day, day_offset, cohort_size
"""

VISITOR_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (SELECT DISTINCT u_ud, u_mid FROM eventlog WHERE u_ud IS NOT NULL),
reach(u_ud, other) AS (
    SELECT u_ud, u_ud FROM links
    UNION SELECT reach.u_ud, b.u_ud FROM reach JOIN links a ON a.u_ud = other JOIN links b ON a.u_mid = b.u_mid
)
SELECT reach.u_ud, min(other) AS group_id, count(DISTINCT other) AS group_visitors,
       count(DISTINCT u_mid) AS group_members
FROM reach JOIN links ON links.u_ud = other GROUP BY ALL
"""

_DEVICE_KEY = "stat_day, platform, browser, browser_v"

DATABASE_STATS_EXPORT = f"""
SELECT *, stat_day AS created
FROM ({NEW_INSTALL_USER_JOB}) FULL JOIN ({ACTIVE_USER_JOB}) USING ({_DEVICE_KEY})
FULL JOIN ({ACTIVE_MEMBER_JOB}) USING ({_DEVICE_KEY}) FULL JOIN ({NEW_MEMBER_JOB}) USING ({_DEVICE_KEY})
"""


def _unpivot_positive_metrics(statement: str, table: str, *labels: str) -> str:
    numbered = ", ".join(
        f"{label} AS label_{n}"
        for n, label in enumerate([*labels, "''", "''"][:3], start=1)
    )
    return f"""
    SELECT {table} AS table_name, stat_day, platform, {numbered}, metric, metric_value
    FROM (UNPIVOT ({statement}) ON COLUMNS(* EXCLUDE (stat_day, platform, {", ".join(labels)}))
          INTO NAME metric VALUE metric_value)
    WHERE metric_value > 0"""


_DEVICE_QUERIES = (
    NEW_INSTALL_USER_JOB,
    ACTIVE_USER_JOB,
    ACTIVE_MEMBER_JOB,
    NEW_MEMBER_JOB,
    SESSION_STATS,
    BROWSER_PAGEVIEWS,
)
_DEVICE_TABLE = "if(browser = '', 'stats_user', 'stats_device_browser')"

NIGHTLY_STATISTICS_REFRESH = (
    f"WITH {_LOADED}, eventlog AS MATERIALIZED (FROM loaded)"
    + " UNION ALL ".join(
        [
            *(
                _unpivot_positive_metrics(
                    statement, _DEVICE_TABLE, "browser", "browser_v"
                )
                for statement in _DEVICE_QUERIES
            ),
            _unpivot_positive_metrics(HOURLY_STATS, "'stats_hourly'", "kpi"),
            _unpivot_positive_metrics(
                LOCATION_STATS, "'stats_device_location'", "country", "province", "city"
            ),
            _unpivot_positive_metrics(INBOUND_STATS, "'stats_inbound'", "source_host"),
        ]
    )
)

PAGE_STATS = """
WITH views AS (
    SELECT *, u_sd IS NOT NULL AND row_number() OVER visit = 1 AS opens,
           if(u_sd IS NULL, NULL, lead(s_time) OVER visit - s_time) AS dwell
    FROM eventlog WHERE en = 'e_pv' AND p_url IS NOT NULL WINDOW visit AS (PARTITION BY u_sd ORDER BY s_time, row_key)
)
SELECT epoch_ms(s_time)::DATE AS stat_day, p_url, count(*) AS pv, count(DISTINCT u_ud) AS visitors,
       count(*) FILTER (opens) AS entrances, count(u_sd) FILTER (dwell IS NULL) AS exits,
       count(*) FILTER (opens AND dwell IS NULL) AS bounces, avg(dwell) AS avg_dwell_ms
FROM views GROUP BY ALL
"""

PURCHASE_FUNNEL = """
WITH launches AS (
    FROM eventlog WHERE en = 'e_l' AND u_ud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY u_ud ORDER BY s_time, row_key) = 1
),
progress AS (
    SELECT l.u_ud, epoch_ms(l.s_time)::DATE AS cohort_day, coalesce(l.pl, 'unknown') AS platform,
           max(list_count([l.en, v.en, r.en, p.en])) AS reached
    FROM launches l
    LEFT JOIN eventlog v ON v.en = 'e_pv' AND v.u_ud = l.u_ud AND v.s_time >= l.s_time
    LEFT JOIN eventlog r ON r.en = 'e_crt' AND r.u_ud = l.u_ud AND r.oid IS NOT NULL AND r.s_time >= v.s_time
    LEFT JOIN eventlog p ON p.en = 'e_cs' AND p.oid = r.oid AND p.s_time >= r.s_time
    GROUP BY ALL
)
SELECT cohort_day, platform, step, count(*) FILTER (reached >= step) AS visitors,
       visitors / nullif(lag(visitors) OVER (PARTITION BY cohort_day, platform ORDER BY step), 0) AS rate
FROM progress, unnest([1, 2, 3, 4]) steps(step) GROUP BY cohort_day, platform, step
"""

_HOST = """translate(regexp_extract(coalesce({}, ''), '^[Hh][Tt][Tt][Pp][Ss]?://([^/:?#]*)', 1),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

REVENUE_ATTRIBUTION = f"""
WITH paid AS (
    SELECT oid, u_ud, s_time, epoch_ms(s_time)::DATE AS stat_day, coalesce(cut, 'unknown') AS currency,
           if(regexp_full_match(cua, '-?[0-9]{{1,9}}([.][0-9]+)?'), try_cast(cua AS DECIMAL(18, 2)), 0) AS amount
    FROM eventlog WHERE en = 'e_crt' AND oid IN (SELECT oid FROM eventlog WHERE en = 'e_cs')
    QUALIFY row_number() OVER (PARTITION BY oid ORDER BY s_time, row_key) = 1
),
touches AS (
    SELECT u_ud, s_time, row_key, {_HOST.format("p_ref")} AS host FROM eventlog
    WHERE en = 'e_pv' AND host NOT IN ('', 'direct', {_HOST.format("p_url")})
),
credited AS (
    SELECT stat_day, currency, coalesce(host, 'direct') AS source_host, amount, count(*) OVER (PARTITION BY oid) AS n,
           row_number() OVER (PARTITION BY oid ORDER BY t.s_time, row_key) AS place
    FROM paid o LEFT JOIN touches t ON t.u_ud = o.u_ud AND o.s_time - t.s_time BETWEEN 0 AND 604800000
)
SELECT stat_day, currency, source_host, sum(if(place = 1, amount, 0))::DECIMAL(18, 2) AS first_amount,
       sum(if(place = n, amount, 0))::DECIMAL(18, 2) AS last_amount, sum(amount::DOUBLE / n) AS shared_amount
FROM credited GROUP BY ALL
"""
