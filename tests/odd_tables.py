"""Generators for small edge-case tables. All values are synthetic, and many are deliberately malformed.

Values are sampled from short lists so that ties, duplicates and boundary values occur frequently.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyway.plans.traffic.passages import FIELDS
from tallyway.sources.tables import SCHEMAS

NEW_YEAR = datetime(2024, 1, 1)
NEW_YEAR_MS = int(NEW_YEAR.replace(tzinfo=UTC).timestamp()) * 1000

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
LICENSE_PLATES = [
    "A",
    "a",
    "A ",
    "B",
    "C",
    "D",
    "E",
    "",
    "无牌",
    None,
    "\uff5e",
    "\U0001f697",
]
MONITOR_IDS = [
    "0001",
    "0001",
    "0001",
    "0002",
    "0002",
    "0003",
    "0004",
    "1",
    "00011",
    "",
    None,
    "a=b",
    "0001,0002",
]
CAMERA_IDS = ["00001", "00002", "1", "", None, "1234567"]
NUMERIC_STRINGS = [
    "0",
    "59",
    "60",
    "89",
    "90",
    "119",
    "120",
    "007",
    "-1",
    "-0",
    "999999999",
]
NUMERIC_STRINGS += ["72.5", " 5", "5\n", "+5", "\u0665", ""]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-01-01 25:00:00",
    "2024-01-01 24:00:00",
    "2024-02-30 10:00:00",
    "2024-01-01 10:00",
]
INVALID_TIMESTAMPS += [
    "2024-01-01 10:00:00\n",
    "2024-01-01T10:00:00",
    "2024-1-01 10:00:00",
    "2024-01-01 10:00:60",
]
LOCATIONS = [
    "局域网",
    " 局域网 ",
    "局域网x",
    "甲省乙市丙区",
    "甲省市",
    "甲省",
    "省乙市",
    "省甲省乙市",
]
LOCATIONS += [
    "内蒙古乙市",
    "内蒙古市",
    "内蒙",
    "广西乙市",
    "广西市乙市",
    "北京市乙区",
    "北京市区乙县",
]
LOCATIONS += ["上海市乙校区", "重庆市小区丙县", "天津市县", "北京", "香港x", "甲国", ""]
IPS = [
    "10.0.0.1",
    "10.0.16.0",
    "10.0.15.255",
    "010.000.020.9",
    "10.0.40.77",
    "10.0.70.1",
    "255.255.255.255",
    "0.0.0.0",
]
IPS += ["10.0.0.256", "10.0.0", "::1", "10.0.0.1,10.0.0.2", " 10.0.33.1", ""]
REFERRERS = [
    "http://A.example/x",
    "HTTPS://a.example:1",
    "http://É.example#",
    "http://",
    "ftp://a",
    "http\u017f://a",
]
TEXT_LINES = [
    "",
    " ",
    "   ",
    "a",
    "a  b ",
    " a",
    "A a\tb",
    "\ufeffa",
    '"q" \\N',
    "é e\u0301 \U0001f697",
]


def write_edge_case_tables(output_dir: Path, seed: int) -> Path:
    """Generate every input table and write it to ``output_dir`` as Parquet."""
    random = Random(seed)
    for name, schema in SCHEMAS.items():
        rows = _TABLE_GENERATORS[name](random)
        random.shuffle(rows)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema), timestamp_utc=False)
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), output_dir / f"{name}.parquet"
        )
    return output_dir


def _generate_rows(random: Random, count: int, **choices: list) -> list[dict]:
    return [
        {name: random.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _add_ids(rows: list[dict], id_column: str) -> list[dict]:
    return [row | {id_column: 3 * i - 50} for i, row in enumerate(rows)]


def _generate_passages(random: Random) -> list[dict]:
    steps = (0, 3, 5, 10, 11, 299, 300, 2100, 3901)
    seconds = [start + step for start in (0, 86_395, 90_000, 345_600) for step in steps]
    timestamps = [str(NEW_YEAR + timedelta(seconds=offset)) for offset in seconds]
    rows = _generate_rows(
        random,
        500,
        pass_date=[
            "2024-01-01",
            "2024-01-02",
            "2024-01-02",
            "2024-01-05",
            "2024-01-02x",
            "2024-02-30",
            "",
            None,
        ],
        monitor_id=MONITOR_IDS,
        camera_id=CAMERA_IDS,
        car=LICENSE_PLATES,
        action_time=2 * timestamps + INVALID_TIMESTAMPS,
        speed=[*NUMERIC_STRINGS, "1234567890", None],
        road_id=["1", "10", "2", "9", "", None],
        area_id=["01", "01", "02", "03", "04", "1", "99", "", None],
    )
    for position, car in enumerate("PQRSTUV"):
        for monitor_index in range(random.choice([3, 4, 5, 5])):
            action_time = NEW_YEAR + timedelta(
                minutes=monitor_index, seconds=4 * position + random.randrange(3)
            )
            rows.append(
                rows[0]
                | {
                    "car": car,
                    "monitor_id": f"000{monitor_index + 1}",
                    "action_time": str(action_time),
                }
            )
    return _add_ids(rows + random.sample(rows, 30), "passage_id")


def _generate_tasks(random: Random) -> list[dict]:
    parameters = _generate_rows(
        random,
        30,
        startDate=[
            ["2024-01-01"],
            ["2024-01-01"],
            ["2024-01-02", "x"],
            ["2"],
            ["2024-03-01"],
            [],
        ],
        endDate=[["2024-01-02"], ["2024-01-31"], ["9'\"\\${x}"], ["9"], [""]],
        topNum=[["2"], ["003"], ["0"], ["999999999"], ["1234567890"], [2]],
        extractNum=[["0"], ["40"], ["17"], ["999999999"], [None]],
        roadFlow=[
            ["0001"],
            ["0001,0001,0001"],
            ["0001,0002,0001,0003,0009,0001"],
            ["0002,,0001"],
            [","],
        ],
        cars=[["A,A,无牌,Z"], ["B, A,"], ["\U0001f697"], "A"],
    )
    payloads = [json.dumps(values) for values in parameters]
    payloads += [
        None,
        "",
        "{}",
        "[]",
        "null",
        payloads[0][:-1],
        payloads[1] + "x",
        payloads[2].replace('"', "'"),
    ]
    task_types = ["monitor_flow", "area_roads", "route", "extract", "companion"]
    rows = [
        {"task_type": task_types[i % 5], "task_param": payload}
        for i, payload in enumerate(payloads)
    ]
    return _add_ids([*rows, {"task_param": payloads[0]}], "task_id")


def _generate_access_log(random: Random) -> list[dict]:
    params = [
        "en=e_pv",
        "en=e_l",
        "en=e%5Fe",
        "en=",
        "en=nope",
        "EN=e_l",
        "en",
        "",
        "=x",
        "%20=x",
        " =x",
        "a=b=c",
    ]
    params += [
        "u_ud=1",
        "u_ud=1",
        "u_ud=%E7%94%B2",
        "u_mid=m",
        "u_id=m",
        "u_id=n",
        "pl=web",
        "pl=all",
        "pl=+",
        "on=o",
    ]
    params += [
        "o_name=x",
        "tt=a+b%2B",
        "tt=%ZZ",
        "tt=%",
        "tt=%+1",
        "tt=%0A",
        "tt=+x%0A",
        "tt=%FF%e7%94",
    ]
    params += ["tt=%2541", "tt=?", "kv_a=1", "kv_a=2", "kv_a1=%26", "kv_=3", "kv=4"]
    params += ["ip=1.1.1.1", "s_time=5", "os=x", "row_key=x", "city=x"]
    params += [
        "b_iev=Fox/1.2+Win",
        "b_iev=Fox/+Cat+7",
        "b_iev=Ct",
        "b_iev=other",
        "b_iev=Tux",
    ]
    timestamps = [
        "1704153599.9999",
        "1704153600",
        " 1704153600.5 ",
        "1704240000.013",
        "0000000007.1",
    ]
    timestamps = 5 * timestamps + ["", "-1", "1.", "1e9", "12345678901"]
    templates = 14 * ["{}^A{}^Ah^A/b?{}"] + [
        "\t {}^A{}^A^A?{}^A^A \x01",
        "{}^A{}^Ah^A/b?{} ^A",
        "{}^A{}^Ah^A/b?{}^Ax",
    ]
    templates += [
        "{}^A{}^Ah^A/b?{}^A^^AA",
        "{}^A{}^Ah^A/b",
        "{}^A{}^Ah^A",
        "{}\x01{}\x01h\x01/b?{}",
        "^A^A^A",
        "",
    ]
    rows = []
    for _ in range(300):
        query = "&".join(
            [random.choice(params[:2]), *random.choices(params, k=random.randrange(12))]
        )
        line = random.choice(templates).format(
            random.choice(IPS), random.choice(timestamps), query
        )
        rows.append(
            {"log_day": random.choice(["2024-01-01", "2024-01-03"]), "line": line}
        )
    return _add_ids(rows, "line_id")


def _generate_eventlog(random: Random) -> list[dict]:
    days = [NEW_YEAR_MS + day * 86_400_000 for day in (-2, -1, 0, 0, 1, 6)] + [
        -86_400_000
    ]
    offsets = [-1, 0, 1, 360_000, 720_001, 3_600_000, 3_600_001, 43_199_999, 43_200_000]
    labels = ["x", "X", "all", "unknown", None]
    kv_pairs = [
        {"k": "a", "v": "1"},
        {"k": "all", "v": "all"},
        {"k": None, "v": "1"},
        {"k": "a", "v": None},
        None,
    ]
    rows = _generate_rows(
        random,
        500,
        s_time=[day + offset for day in days for offset in offsets],
        ip=[*IPS[:-1], "10.0.0.1\n", None],
        en=[
            "e_pv",
            "e_pv",
            "e_pv",
            "e_l",
            "e_crt",
            "e_crt",
            "e_cs",
            "e_cs",
            "e_cr",
            "e_e",
            "E_PV",
        ],
        u_ud=[*"aaaaaabcdefghij", None, None],
        u_mid=[*"abmnop", *[None] * 60],
        u_sd=[*"sssstuvwxyz", None],
        p_url=[*REFERRERS[:3], None],
        p_ref=[*REFERRERS, None],
        oid=[*"1111123456789", None],
        cua=[
            "1",
            "0.005",
            "-0.005",
            "2.344999999999",
            "999999999.999",
            "1234567890",
            "1.",
            "NaN",
            "1,5",
            "1\n",
            None,
        ],
        du=[*NUMERIC_STRINGS[:-1], None],
        kv=[None, [], kv_pairs, kv_pairs[:1] * 2],
        **dict.fromkeys(
            [
                "pl",
                "cut",
                "pt",
                "ca",
                "ac",
                "browser",
                "browser_v",
                "country",
                "province",
                "city",
            ],
            labels,
        ),
    )
    return [row | {"row_key": str(i)} for i, row in enumerate(rows)]


def _generate_ip_ranges(random: Random) -> list[dict]:
    starts = [
        (10 << 24) + offset
        for offset in [0, 4095, 4096, *random.sample(range(4097, 16_000), 40)]
    ]
    bounds = [
        (start, start + random.choice([-1, 0, 1, 300, 2_000, 9_000]))
        for start in starts
    ]
    bounds += [
        (0, 0),
        (2**32 - 1, 2**32 - 1),
        ((11 << 24) - 1, 11 << 24),
        (11 << 24, 11 << 24),
    ]
    locations = [*LOCATIONS, None]
    carriers = ["乙学院", " ", "", None]
    return [
        {
            "ip_start": start,
            "ip_end": end,
            "place": locations[i % len(locations)],
            "area": random.choice(carriers),
        }
        for i, (start, end) in enumerate(bounds)
    ]


def _generate_ua_rules(random: Random) -> list[dict]:
    rules = [
        ("browser", 1, "Fox/", "Fox's \\ ${x}", "Fox/([0-9.]*)", None),
        ("browser", 1, "Ca?t", "Cat", r"Cat (\d)", None),
        ("browser", 0, r"Cat \d|Dog", "Pet", None, None),
        ("os", 5, "Win", "Win", None, "Win 1"),
        ("os", -5, "^Tux$", "Tux", None, None),
        ("device", 0, ".", "Any", None, None),
    ]
    columns = [
        "kind",
        "priority",
        "match_regex",
        "family_name",
        "version_regex",
        "full_name",
    ]
    return _add_ids(
        [dict(zip(columns, rule)) for rule in random.sample(rules, len(rules))],
        "rule_id",
    )


def _generate_text_lines(random: Random) -> list[dict]:
    fields = ["", "", "a", "b", " ", '"', "\\N", "\\", "#", "\ufeff", "9", "10"]
    amounts = [
        "1361",
        "137",
        "13",
        "139 ",
        "",
        "\\N",
        "-5",
        "999999999999",
        "1234567890123",
        "0",
        "0",
        "7",
        "\ufeff1",
    ]
    entries = [
        "status=ok",
        "status=a b",
        "status=",
        "status=a=b",
        "xstatus=1",
        "=1",
        "",
        "monitorId=7",
        "firmware=$1",
    ]
    formats_by_folder = {
        "traffic": ("\t", fields, 11),
        "registry": ("\t", fields, 4),
        "fruit": ("\t", fields, 6),
        "web": (" ", fields, 16),
        "ads": (" ", fields[1:4] + fields[-2:], 9),
        "phone": ("\t", amounts, 10),
        "packed": ("|", entries, 6),
    }
    rows = [
        {
            "folder": folder,
            "line": separator.join(
                random.choices(values, k=random.randrange(field_limit))
            ),
        }
        for _ in range(150)
        for folder, (separator, values, field_limit) in formats_by_folder.items()
    ]
    return _add_ids(rows, "line_id")


def _generate_documents(random: Random) -> list[dict]:
    parts = [*TEXT_LINES, "\n", "\n", "\r", "\r", "\r\n", "\u2028"]
    texts = ["".join(random.choices(parts, k=random.randrange(7))) for _ in range(100)]
    return _add_ids(
        [{"text": text} for text in [*texts, None, "\n", "a\r\r"]], "doc_id"
    )


def _generate_topic_records(random: Random) -> list[dict]:
    micros = [
        0,
        1,
        2_999_999,
        3_000_000,
        4_999_999,
        5_000_000,
        14_000_000,
        300_000_000,
        304_999_999,
    ]
    timestamps = [NEW_YEAR + timedelta(microseconds=offset) for offset in micros]
    passages = [
        "\t".join(row[name] or "" for name in FIELDS)
        for row in _generate_passages(random)[:60]
    ]
    commit_keys = [
        f"{group}:road:{partition}"
        for group in ("archive", "other")
        for partition in ("0", "1", "02", "3")
    ]
    topics = {
        "road": ([None, "k"], [*passages, "", "x\t0001", "x\t0001\tc\tA", None]),
        "words": ([None], [*TEXT_LINES, None]),
        "numbers": ([""], [*NUMERIC_STRINGS, "999999999999", "1234567890123", None]),
        "watchlist": (LICENSE_PLATES, ["stolen", "", None]),
        "offsets": (
            [*commit_keys, "archive:words:0", None],
            ["0", "7", "040", "9" * 18, "9" * 19, "-1", "x", None],
        ),
    }
    return [
        row | {"topic": topic, "partition_no": partition, "record_offset": 3 * i}
        for topic, (keys, values) in topics.items()
        for partition in range(4)
        for i, row in enumerate(
            _generate_rows(
                random, 20, record_key=keys, record_value=values, arrived_at=timestamps
            )
        )
    ]


def _generate_cell_calls(random: Random) -> list[dict]:
    rare_ops = ["delete_column", "delete_family", "delete_row", "PUT"]
    rows = _generate_rows(
        random,
        900,
        op=60 * ["put"] + 25 * ["delete_version"] + 5 * ["get"] + rare_ops,
        row_key=["dev_", "dev_", "dev_", "dev|", "device", "Dev_1", ""],
        col_family=["info", "info", "info", "stat", "", None],
        qualifier=["name", "name", "name", "score", "", None],
        ts=list(range(-2, 14)),
        cell_value=["a", "b", "c", "", None],
    )
    rows = _add_ids(rows, "call_id")
    return rows + random.choices(rows, k=150)


def _generate_feed_actions(random: Random) -> list[dict]:
    users = [*"aaabcdefghijk", "A", "", "a_1", "\uff5e", "\U0001f697"]
    verbs = ["post", "post", "follow", "follow", "follow", "unfollow", "like"]
    timestamps = list(range(-1, 12))
    bodies = ["x\ny", "", None]
    rows = _generate_rows(
        random,
        500,
        ts=timestamps,
        verb=verbs,
        actor=users,
        followee=[*users, None],
        body=bodies,
    )
    rows = _add_ids(rows, "action_id")
    return rows + random.choices(rows, k=80)


_TABLE_GENERATORS = {
    "passages": _generate_passages,
    "cameras": lambda random: _generate_rows(
        random,
        40,
        monitor_id=[*MONITOR_IDS[1:], "0009"],
        camera_id=[*CAMERA_IDS, "00009"],
    ),
    "areas": lambda random: [
        {"area_id": f"0{i + 1}", "area_name": name}
        for i, name in enumerate([*"xyx", None, "z"])
    ],
    "tasks": _generate_tasks,
    "access_log": _generate_access_log,
    "eventlog": _generate_eventlog,
    "ip_ranges": _generate_ip_ranges,
    "ua_rules": _generate_ua_rules,
    "text_lines": _generate_text_lines,
    "documents": _generate_documents,
    "topic_records": _generate_topic_records,
    "cell_calls": _generate_cell_calls,
    "feed_actions": _generate_feed_actions,
}
