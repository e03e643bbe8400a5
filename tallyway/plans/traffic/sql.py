"""The traffic queries' results, stated as plainly as possible in DuckDB's SQL. Tests compare the two."""

_PARAMETERS = """
first_items AS (
    SELECT task_id, task_type, key,
           CASE WHEN json_type(document, '$.' || key || '[0]') = 'VARCHAR'
                THEN nullif(json_extract_string(document, '$.' || key || '[0]'), '') END AS item
    FROM (SELECT *, CASE WHEN json_valid(task_param) THEN task_param END AS document FROM tasks),
         unnest(['startDate', 'endDate', 'topNum', 'extractNum', 'roadFlow', 'cars']) keys(key)
),
parameters AS (
    SELECT task_id, task_type,
           max(item) FILTER (key = 'startDate') AS start_date,
           max(item) FILTER (key = 'endDate') AS end_date,
           (max(item) FILTER (key = 'topNum' AND regexp_full_match(item, '[0-9]{1,9}')))::INT AS top_num,
           (max(item) FILTER (key = 'extractNum' AND regexp_full_match(item, '[0-9]{1,9}')))::INT AS extract_num,
           string_split(max(item) FILTER (key = 'roadFlow'), ',') AS road_flow,
           string_split(max(item) FILTER (key = 'cars'), ',') AS cars
    FROM first_items GROUP BY ALL
)"""

_TYPED = """
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(action_time, '\\d{4}-\\d\\d-\\d\\d ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d')
                THEN try_cast(action_time AS TIMESTAMP) END AS moment,
           epoch(moment)::BIGINT AS seconds,
           CASE WHEN regexp_full_match(speed, '-?[0-9]{1,9}') THEN try_cast(speed AS INT) END AS kmh
    FROM passages
)"""

_REGISTERED = """
registered AS (
    SELECT DISTINCT monitor_id, camera_id FROM cameras WHERE monitor_id IS NOT NULL AND camera_id IS NOT NULL
)"""

_MOVES = f"""{_TYPED},
moves AS (
    SELECT car, monitor_id AS from_monitor, lead(monitor_id) OVER track AS to_monitor,
           seconds AS departed, lead(seconds) OVER track AS arrived
    FROM typed WHERE car <> '无牌' AND monitor_id IS NOT NULL AND seconds IS NOT NULL
    WINDOW track AS (PARTITION BY car ORDER BY seconds, passage_id)
)"""

_BAND_COUNTS = """
    count(*) FILTER (kmh BETWEEN 0 AND 59) AS low_count, count(*) FILTER (kmh BETWEEN 60 AND 89) AS normal_count,
    count(*) FILTER (kmh BETWEEN 90 AND 119) AS medium_count, count(*) FILTER (kmh >= 120) AS high_count"""
_MOST_SPEEDING = (
    "high_count DESC, medium_count DESC, normal_count DESC, low_count DESC, monitor_id"
)
_LOWER_MEDIAN = "list_sort(list(arrived - departed))[(count(*) + 1) // 2]"


def _task_range_ctes(task_type: str, parameter: str) -> str:
    return f"""{_PARAMETERS}, {_TYPED},
    runnable AS (
        SELECT * FROM parameters
        WHERE task_type = '{task_type}' AND start_date IS NOT NULL AND end_date IS NOT NULL AND {parameter} IS NOT NULL
    ),
    in_range AS (SELECT * FROM runnable JOIN typed ON pass_date BETWEEN start_date AND end_date)"""


_MONITOR_FLOW = _task_range_ctes("monitor_flow", "top_num")

_BUSIEST = f"""{_MONITOR_FLOW},
busiest AS (
    SELECT task_id, monitor_id, count(*) AS car_count,
           row_number() OVER (PARTITION BY task_id ORDER BY count(*) DESC, monitor_id)::INT AS rank_no
    FROM in_range WHERE monitor_id IN (SELECT monitor_id FROM cameras)
    GROUP BY task_id, top_num, monitor_id QUALIFY rank_no <= top_num
)"""

_SPEEDING = f"""{_MONITOR_FLOW},
speeding AS (
    SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY {_MOST_SPEEDING})::INT AS monitor_rank
    FROM (SELECT task_id, monitor_id, {_BAND_COUNTS}
          FROM in_range WHERE monitor_id IS NOT NULL AND kmh IS NOT NULL GROUP BY ALL)
    QUALIFY monitor_rank <= 5
)"""

_COHORT = f"""{_MONITOR_FLOW},
cohort AS (
    SELECT task_id, car FROM in_range WHERE monitor_id = '0001' AND car IS NOT NULL AND seconds IS NOT NULL
    GROUP BY task_id, car QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY car) <= 20
)"""

TRAFFIC_TABLE_LOAD = """
WITH split AS (
    SELECT folder, list_transform(string_split(line, chr(9)), lambda field: nullif(field, '\\N')) AS f FROM text_lines
)
SELECT 'monitor_flow_action' AS table_name, f[1] AS pass_date, f[2] AS monitor_id, f[3] AS camera_id, f[4] AS car,
       f[5] AS action_time, f[6] AS speed, f[7] AS road_id, f[8] AS area_id
FROM split WHERE folder = 'traffic'
UNION ALL
SELECT 'monitor_camera_info', NULL, f[1], f[2], NULL, NULL, NULL, NULL, NULL FROM split WHERE folder = 'registry'
"""

TASK_PARAMETERS = f"WITH {_PARAMETERS} SELECT * EXCLUDE (task_type) FROM parameters"

NORMALIZE_PASSAGES = f"""
WITH {_TYPED}
SELECT passage_id,
       CASE WHEN regexp_full_match(pass_date, '\\d{{4}}-\\d\\d-\\d\\d')
            THEN try_cast(pass_date AS DATE) END AS pass_date,
       if(regexp_full_match(monitor_id, '[0-9]{{1,4}}'), lpad(monitor_id, 4, '0'), monitor_id) AS monitor_id,
       if(regexp_full_match(camera_id, '[0-9]{{1,5}}'), lpad(camera_id, 5, '0'), camera_id) AS camera_id,
       car, moment AS action_time, kmh AS speed, road_id,
       if(regexp_full_match(area_id, '[0-9]{{1,2}}'), lpad(area_id, 2, '0'), area_id) AS area_id
FROM typed
"""

MONITOR_FLOW_JOB = f"""
WITH {_MONITOR_FLOW}, {_REGISTERED},
checked AS (
    SELECT task_id, monitor_id, camera_id,
           EXISTS (FROM in_range p
               WHERE (p.task_id, p.monitor_id, p.camera_id) = (t.task_id, r.monitor_id, r.camera_id))
               AS reported
    FROM runnable t, registered r
),
health AS (
    SELECT task_id, monitor_id, count(*) FILTER (reported) AS good, count(*) FILTER (NOT reported) AS bad,
           string_agg(camera_id, ',' ORDER BY camera_id) FILTER (NOT reported) AS missing
    FROM checked GROUP BY ALL
)
SELECT task_id, count(*) FILTER (bad = 0) AS normal_monitors, coalesce(sum(good), 0)::BIGINT AS normal_cameras,
       count(*) FILTER (bad > 0) AS abnormal_monitors, coalesce(sum(bad), 0)::BIGINT AS abnormal_cameras,
       coalesce(string_agg(monitor_id || ':' || missing, '~' ORDER BY monitor_id), '') AS abnormal_infos
FROM runnable LEFT JOIN health USING (task_id) GROUP BY ALL
"""

TOP_MONITORS = f"WITH {_BUSIEST} SELECT * FROM busiest"

TOP_MONITOR_DETAILS = f"""
WITH {_BUSIEST}
SELECT task_id, passage_id, pass_date, monitor_id, camera_id, car, action_time, speed, road_id
FROM in_range JOIN busiest USING (task_id, monitor_id)
"""

TOP_SPEED_MONITORS = f"WITH {_SPEEDING} SELECT * FROM speeding"

FASTEST_PASSAGES = f"""
WITH {_SPEEDING}
SELECT task_id, passage_id, monitor_rank,
       row_number() OVER (PARTITION BY task_id, monitor_id ORDER BY kmh DESC, passage_id)::INT AS speed_rank,
       pass_date, monitor_id, camera_id, car, action_time, kmh AS speed, road_id
FROM in_range JOIN speeding USING (task_id, monitor_id) WHERE kmh IS NOT NULL QUALIFY speed_rank <= 10
"""

AREA_PASSAGES = f"""
WITH {_MONITOR_FLOW}
SELECT task_id, passage_id, pass_date, monitor_id, camera_id, car, action_time, speed, road_id, area_id
FROM in_range WHERE area_id = '01'
"""

CARS_IN_BOTH_AREAS = f"""
WITH {_MONITOR_FLOW}
SELECT task_id, car FROM in_range WHERE area_id = '01' AND car IS NOT NULL
INTERSECT
SELECT task_id, car FROM in_range WHERE area_id = '02'
"""

MONITOR_COHORT = f"WITH {_COHORT} SELECT * FROM cohort"

COHORT_TRACKS = f"""
WITH {_COHORT}
SELECT task_id, car, string_agg(monitor_id || ' at ' || action_time || '-->', '' ORDER BY seconds, passage_id) AS track
FROM in_range JOIN cohort USING (task_id, car) WHERE seconds IS NOT NULL GROUP BY ALL
"""

AREA_ROAD_FLOW = """
SELECT area_name, road_id, sum(cars)::BIGINT AS car_count,
       coalesce(string_agg(monitor_id || '=' || n, '|' ORDER BY monitor_id), '') AS monitor_infos
FROM (SELECT area_name, road_id, monitor_id, count(car) AS cars, count(*) AS n
      FROM passages JOIN areas USING (area_id) GROUP BY ALL)
GROUP BY ALL
"""

AREA_TOP_ROADS = f"""
WITH {_task_range_ctes("area_roads", "task_id")},
roads AS (
    SELECT task_id, area_name, road_id, sum(plated)::BIGINT AS car_count,
           coalesce(string_agg(monitor_id || '=' || n, '|' ORDER BY monitor_id), '') AS monitor_infos
    FROM (SELECT task_id, area_name, road_id, monitor_id, count(car) AS plated, count(*) AS n
          FROM in_range JOIN areas USING (area_id) GROUP BY ALL)
    GROUP BY ALL
)
SELECT *, CASE WHEN car_count > 170 THEN 'A LEVEL' WHEN car_count > 160 THEN 'B LEVEL'
               WHEN car_count > 150 THEN 'C LEVEL' ELSE 'D LEVEL' END AS flow_level
FROM roads QUALIFY row_number() OVER (PARTITION BY task_id, area_name ORDER BY car_count DESC, road_id NULLS LAST) <= 3
"""

ROUTE_CONVERSION = f"""
WITH {_task_range_ctes("route", "road_flow")},
steps AS (SELECT task_id, step, road_flow[:step] AS prefix FROM runnable, generate_series(1, len(road_flow)) s(step)),
stretches AS (
    SELECT task_id, list(monitor_id) OVER (
               PARTITION BY task_id, car ORDER BY seconds, passage_id
               ROWS BETWEEN CURRENT ROW AND len(road_flow) FOLLOWING) AS ahead
    FROM in_range WHERE car IS NOT NULL AND monitor_id IS NOT NULL AND seconds IS NOT NULL
),
counted AS (
    SELECT task_id, step, prefix, count(*) FILTER (ahead[:step] = prefix) AS occurrences
    FROM steps LEFT JOIN stretches USING (task_id) GROUP BY task_id, step, prefix
)
SELECT task_id, step::INT AS step, array_to_string(prefix, ',') AS route_prefix, occurrences,
       round((1000 * nullif(occurrences, 0) // lag(nullif(occurrences, 0)) OVER (PARTITION BY task_id ORDER BY step))
             * 0.001, 2)::DECIMAL(3, 2) AS rate
FROM counted
"""

HOURLY_CARS = f"""
WITH {_TYPED}
SELECT DISTINCT strftime(moment, '%Y-%m-%d_%H') AS date_hour, car FROM typed
WHERE car IS NOT NULL AND moment IS NOT NULL
"""

SAMPLE_QUOTAS = f"""
WITH {_task_range_ctes("extract", "extract_num")},
hours AS (
    SELECT task_id, extract_num, strftime(moment, '%Y-%m-%d_%H') AS date_hour, moment::DATE AS sample_day,
           count(DISTINCT car) AS hour_cars
    FROM in_range WHERE car IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
)
SELECT task_id, date_hour, sample_day, hour_cars,
       least(hour_cars, floor(hour_cars::DOUBLE / sum(hour_cars) OVER (PARTITION BY task_id, sample_day)
           * (extract_num // count(DISTINCT sample_day) OVER (PARTITION BY task_id)))::BIGINT) AS quota
FROM hours
"""

LISTED_CAR_PASSAGES = f"""
WITH {_task_range_ctes("companion", "cars")}
SELECT task_id, passage_id, pass_date, monitor_id, camera_id, car, action_time, speed, road_id, area_id
FROM in_range WHERE list_contains(cars, car)
"""

COMPANION_CARS = f"""
WITH {_task_range_ctes("companion", "cars")},
visits AS (
    SELECT DISTINCT task_id, monitor_id, seconds // 300 AS slot, car, list_contains(cars, car) AS listed
    FROM in_range WHERE car <> '无牌'
)
SELECT task_id, a.car, b.car AS companion, count(*) AS shared_slots
FROM visits a JOIN visits b USING (task_id, monitor_id, slot) WHERE a.listed AND a.car <> b.car
GROUP BY ALL HAVING count(*) >= 2
"""

MONITOR_SUMMARY = """
SELECT monitor_id, coalesce(string_agg(DISTINCT camera_id, ',' ORDER BY camera_id), '') AS camera_ids,
       count(DISTINCT camera_id) AS camera_count, count(*) AS car_count
FROM passages WHERE monitor_id IS NOT NULL GROUP BY ALL
"""

MONITOR_HEALTH = f"""
WITH {_REGISTERED}
SELECT monitor_id, count(seen) AS normal_cameras, count(*) - count(seen) AS abnormal_cameras,
       coalesce(string_agg(camera_id, ',' ORDER BY camera_id) FILTER (seen IS NULL), '') AS missing_ids,
       count(*) = count(seen) AS is_normal
FROM registered LEFT JOIN (SELECT DISTINCT monitor_id, camera_id, true AS seen FROM passages)
    USING (monitor_id, camera_id)
GROUP BY ALL
"""

CAMERA_OUTAGES = f"""
WITH {_TYPED}, {_REGISTERED},
calendar AS (
    SELECT unnest(generate_series(min(moment::DATE), max(moment::DATE), INTERVAL 1 DAY))::DATE AS day FROM typed
),
silent AS (SELECT * FROM registered, calendar EXCEPT SELECT monitor_id, camera_id, moment::DATE FROM typed),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY monitor_id, camera_id ORDER BY day)::INT AS run FROM silent)
SELECT monitor_id, camera_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS silent_days
FROM runs GROUP BY monitor_id, camera_id, run
"""

SPEED_BAND_RANKING = f"""
WITH {_TYPED}
SELECT *, row_number() OVER (ORDER BY {_MOST_SPEEDING})::INT AS rank_no
FROM (SELECT monitor_id, {_BAND_COUNTS} FROM typed WHERE monitor_id IS NOT NULL GROUP BY ALL)
"""

ROAD_SPEED_AVERAGE_MERGE = f"""
WITH {_TYPED}
SELECT road_id, count(kmh) AS speed_count, coalesce(sum(kmh), 0)::BIGINT AS speed_sum, avg(kmh) AS avg_speed
FROM typed WHERE road_id IS NOT NULL GROUP BY ALL
"""

CAR_TRACKS = f"""
WITH {_TYPED}
SELECT car, last(pass_date ORDER BY seconds, passage_id) AS pass_date,
       string_agg(monitor_id, ',' ORDER BY seconds, passage_id) AS track, count(*) AS passage_count
FROM typed WHERE car IS NOT NULL AND monitor_id IS NOT NULL AND seconds IS NOT NULL GROUP BY car
"""

SLOT_ROSTER = f"""
WITH {_TYPED},
slots AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, moment) AS slot FROM typed)
SELECT monitor_id,
       strftime(slot, '%Y-%m-%d %H:%M~') || strftime(slot + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M') AS range_time,
       string_agg(car || '=' || action_time, '|' ORDER BY action_time, car) AS cars
FROM slots WHERE car IS NOT NULL AND monitor_id IS NOT NULL AND slot IS NOT NULL GROUP BY ALL
"""

AREA_HISTOGRAM_MERGE = """
WITH used AS (SELECT * FROM passages WHERE area_id IS NOT NULL AND regexp_full_match(monitor_id, '[^=|]+'))
SELECT area_id, histogram_count, string_agg(monitor_id || '=' || n, '|' ORDER BY monitor_id) AS monitor_infos
FROM (SELECT area_id, monitor_id, count(*) AS n FROM used GROUP BY ALL)
JOIN (SELECT area_id, count(DISTINCT [pass_date]) AS histogram_count FROM used GROUP BY ALL) USING (area_id)
GROUP BY ALL
"""

AREA_TRIP_MATRIX = f"""
WITH {_TYPED},
gaps AS (
    SELECT *, seconds - lag(seconds) OVER (PARTITION BY car ORDER BY seconds, passage_id) AS gap
    FROM typed WHERE car <> '无牌' AND seconds IS NOT NULL AND area_id IN (SELECT area_id FROM areas)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY car ORDER BY seconds, passage_id) AS trip FROM gaps
),
journeys AS (
    SELECT car, hour(min(moment))::INT AS start_hour, max(seconds) - min(seconds) AS duration,
           first(area_id ORDER BY seconds, passage_id) AS origin_area,
           last(area_id ORDER BY seconds, passage_id) AS destination_area
    FROM numbered GROUP BY car, trip
)
SELECT start_hour, origin_area, destination_area, count(*) AS trips, count(DISTINCT car) AS cars,
       sum(duration)::BIGINT AS total_seconds
FROM journeys WHERE duration > 0 GROUP BY ALL
"""

MONITOR_TRANSITIONS = f"""
WITH {_MOVES}
SELECT from_monitor, to_monitor, count(*) AS moves, count(*) / any_value(passed) AS rate,
       {_LOWER_MEDIAN} AS median_seconds
FROM (SELECT *, count(*) OVER (PARTITION BY from_monitor) AS passed FROM moves)
WHERE to_monitor IS NOT NULL GROUP BY from_monitor, to_monitor
"""

QUICKEST_ROUTES = f"""
WITH RECURSIVE {_MOVES},
links AS MATERIALIZED (
    SELECT from_monitor, to_monitor, {_LOWER_MEDIAN} AS cost
    FROM moves WHERE from_monitor <> to_monitor AND arrived - departed BETWEEN 1 AND 1800
    GROUP BY from_monitor, to_monitor QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY from_monitor)
),
walks(monitor_id, total_seconds, hops) AS (
    SELECT '0001', 0::BIGINT, 0
    UNION ALL
    SELECT to_monitor, min(total_seconds + cost), hops + 1 FROM walks JOIN links ON from_monitor = monitor_id
    WHERE hops < (SELECT count(DISTINCT from_monitor) FROM links) GROUP BY to_monitor, hops
)
SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY monitor_id ORDER BY total_seconds, hops) = 1
"""

CLONED_PLATES = f"""
WITH {_TYPED},
sightings AS (
    SELECT DISTINCT car, area_id, moment, seconds FROM typed
    WHERE car <> '无牌' AND area_id IN (SELECT area_id FROM areas)
)
SELECT car, count(*) AS conflicts, min(least(a.moment, b.moment)) AS first_time,
       max(greatest(a.moment, b.moment)) AS last_time
FROM sightings a JOIN sightings b USING (car) WHERE a.area_id < b.area_id AND abs(a.seconds - b.seconds) <= 10
GROUP BY ALL
"""

CONVOY_GROUPS = f"""
WITH RECURSIVE {_MOVES},
links AS MATERIALIZED (
    SELECT a.car, b.car AS other FROM moves a JOIN moves b USING (from_monitor, to_monitor)
    WHERE from_monitor <> to_monitor AND a.car <> b.car
      AND abs(a.departed - b.departed) <= 5 AND abs(a.arrived - b.arrived) <= 5
    GROUP BY ALL HAVING count(DISTINCT (from_monitor, to_monitor)) >= 3
),
reach(car, other) AS (
    SELECT car, car FROM links UNION SELECT reach.car, links.other FROM reach JOIN links ON links.car = reach.other
)
SELECT car, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.car = reach.car) AS linked_cars
FROM reach GROUP BY car
"""

DATABASE_AREA_TRAFFIC = f"""
WITH {_task_range_ctes("area_roads", "task_id")}
SELECT task_id, passage_id, area_id, area_name, road_id, monitor_id, car FROM in_range JOIN areas USING (area_id)
"""

CAR_TRACK_SEGMENTS = f"""
WITH {_TYPED},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY car ORDER BY seconds, passage_id) AS place
    FROM typed WHERE car IS NOT NULL AND monitor_id IS NOT NULL AND seconds IS NOT NULL
)
SELECT car, (place + 999) // 1000 AS segment_no, string_agg(monitor_id, ',' ORDER BY place) AS track,
       count(*) AS passage_count
FROM numbered GROUP BY ALL
"""

CONGESTION_EPISODES = f"""
WITH {_TYPED},
measured AS (FROM typed WHERE monitor_id IS NOT NULL AND seconds IS NOT NULL AND kmh IS NOT NULL AND speed[1] <> '-'),
free AS (SELECT monitor_id, list_sort(list(kmh))[(85 * count(*) + 99) // 100] AS free_speed FROM measured GROUP BY 1),
jammed AS (
    SELECT monitor_id, free_speed, time_bucket(INTERVAL 5 MINUTE, moment) AS slot, count(*) AS n, sum(kmh) AS total
    FROM measured JOIN free USING (monitor_id) GROUP BY ALL HAVING n >= 3 AND 10 * total < 7 * n * free_speed
),
runs AS (SELECT *, epoch(slot) - 300 * row_number() OVER (PARTITION BY monitor_id ORDER BY slot) AS run FROM jammed)
SELECT monitor_id, min(slot) AS start_time, max(slot) + INTERVAL 5 MINUTE AS end_time, free_speed,
       sum(n)::BIGINT AS passage_count, sum(total) / sum(n) AS avg_speed
FROM runs GROUP BY monitor_id, free_speed, run
"""

FREQUENT_ROUTES = f"""
WITH {_TYPED},
marked AS (
    SELECT *, coalesce(seconds - lag(seconds) OVER track > 1800, true) AS opens, lag(monitor_id) OVER track AS before
    FROM typed WHERE car <> '无牌' AND NOT contains(monitor_id, ',') AND seconds IS NOT NULL
    WINDOW track AS (PARTITION BY car ORDER BY seconds, passage_id)
),
halts AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY car ORDER BY seconds, passage_id) AS trip
    FROM marked WHERE opens OR monitor_id <> before
),
journeys AS (SELECT car, trip, list(monitor_id ORDER BY seconds, passage_id) AS way FROM halts GROUP BY ALL),
starts AS (SELECT *, unnest(range(1, len(way))) AS head FROM journeys),
taken AS (SELECT *, unnest(range(head + 1, len(way) + 1)) AS tail FROM starts)
SELECT array_to_string(way[head:tail], ',') AS route, (tail - head + 1)::INT AS stops,
       count(DISTINCT (car, trip)) AS trips, count(DISTINCT car) AS cars
FROM taken GROUP BY 1, 2 HAVING trips >= 2 AND 1000 * trips >= (SELECT count(*) FROM journeys)
"""
