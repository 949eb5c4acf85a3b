"""Synthetic tables that cover input edge cases. The malformed text is intentional.

Every table has a hot key with a third of its rows. The data includes heavy duplication, timestamps
one microsecond either side of each boundary, arrival times out of order with respect to seq, and
ids that differ only by a space.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import CSV_HEADER, make_sns_record, variants

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_VARIANTS_TYPE = pa.list_(pa.struct({"id": _ID, "clicks": _ID, "views": _ID}))

SCHEMAS = {
    "user_events": {
        "user_id": _ID,
        "teaser_id": _ID,
        "event_type": _TEXT,
        "event_time": _TIME,
        "device_type": _TEXT,
        "country": _TEXT,
    },
    "event_csv_lines": {"file_name": _TEXT, "line_no": _ID, "line_text": _TEXT},
    "notifications": {
        "seq": _ID,
        "received_at": _TIME,
        "request_id": _TEXT,
        "envelope": _TEXT,
    },
    "test_messages": {
        "seq": _ID,
        "received_at": _TIME,
        "message_id": _TEXT,
        "test_id": _TEXT,
        "content_id": _TEXT,
        "variants": _VARIANTS_TYPE,
        "msg_timestamp": _TIME,
    },
    "ab_test_results": {
        "test_id": _TEXT,
        "test_name": _TEXT,
        "evaluated_at": _TIME,
        "winner_variant": _ID,
        "raw_payload": _TEXT,
        "created_at": _TIME,
        "updated_at": _TIME,
    },
    "ab_test_variant_snapshots": {
        "id": _ID,
        "test_id": _TEXT,
        "variant_id": _ID,
        "impressions": _ID,
        "clicks": _ID,
        "ctr": pa.decimal128(10, 6),
        "recorded_at": _TIME,
    },
}
SCHEMAS["logged_events"] = {**SCHEMAS["user_events"], "logged_at": _TIME}

_NEW_YEAR = datetime(2023, 1, 1, tzinfo=UTC)
_MARCH = datetime(2025, 3, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
_HOT_TEST_ID = "1:::layout:::hot"
_TEST_IDS = [
    "a",
    "A",
    "a ",
    "",
    "ü\"\\'😀",
    ":::::::",
    "1:::x:::y:::z",
    "long" * 9000,
    "77",
] + [f"{n}:::{element}:::t" for n in range(12) for element in ("title", "Title", "")]


def write_tables(output_dir: Path, empty: bool = False) -> str:
    """Write the tables as Parquet (schema only if ``empty``) and return the directory path."""
    random = Random(5)
    generators = (
        _generate_events,
        _generate_export_lines,
        _generate_notifications,
        _generate_messages,
        _results,
        _snapshots,
        _generate_logged_events,
    )
    for (name, columns), generate_rows in zip(SCHEMAS.items(), generators):
        rows = [] if empty else generate_rows(random)
        random.shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_events(random: Random) -> list[tuple]:
    choice = random.choice

    def generate_event_time():
        day = timedelta(
            days=choice([-19_358, -365, -200, -29, -7, -1, 0, 0, 0, 1, 58, 59, 70])
        )
        step = choice(
            [timedelta(minutes=30), timedelta(minutes=30), timedelta(seconds=5)]
        )
        return (
            _NEW_YEAR
            + day
            + random.randint(-4, 4) * step
            + choice([-1, 0, 0, 1]) * _MICROSECOND
        )

    def make_row(user, teaser, event_type=None, event_time=None):
        event_types = ["impression"] * 9 + ["click"] * 5 + ["Click", "click ", "", None]
        return (
            user,
            teaser,
            event_type or choice(event_types),
            event_time or (generate_event_time() if random.random() > 0.02 else None),
            choice(["mobile", "mobile", "desktop", "Mobile", "", None]),
            choice(["DE", "DE", "FR", "de", "Türkiye", "😀", "", None]),
        )

    users = [None, -3, 2**62, *range(40)]
    teasers = [None, -1, 2**62, *range(12)]
    rows = [make_row(choice(users), choice(teasers)) for _ in range(2_500)]
    rows += [make_row(7, 1) for _ in range(1_500)]
    rows += [make_row(7, 1, "click", _NEW_YEAR - _MICROSECOND)] * 700
    # Crawlers click large, partially overlapping sets of teasers each day.
    for crawler in (100, 101, 102):
        for day in (0, 1):
            for teaser in random.sample(range(260), 50 + 45 * (crawler - 100)):
                rows.append(
                    make_row(crawler, teaser, "click", _NEW_YEAR + timedelta(days=day))
                )
    # Two users click each pair of adjacent teasers, forming a long chain in the co-click graph.
    for edge in range(40):
        for user in (1_000 + edge, 2_000 + edge):
            rows += [
                make_row(user, 500 + edge + offset, "click", _NEW_YEAR)
                for offset in (0, 1)
            ]
    # One user stays just below the bot event-rate threshold, and the other reaches it.
    for user, count in ((200, 19), (201, 20)):
        event_times = (_NEW_YEAR - timedelta(seconds=1 + n) for n in range(count))
        rows += [
            make_row(user, 2, "impression", event_time) for event_time in event_times
        ] * 2
    return rows


def _generate_logged_events(random: Random) -> list[tuple]:
    delays = [
        timedelta(hours=hours) for hours in (0, 0, 0, 2, 2.5, 3, -2, -2.5, -9_000)
    ]
    arrivals = (
        (row, (row[3] or _NEW_YEAR) + random.choice(delays))
        for row in _generate_events(random)
    )
    return [(*row, logged_at) for row, logged_at in arrivals]


def _generate_export_lines(random: Random) -> list[tuple]:
    ids = [
        "1",
        "2",
        "3",
        " 3 ",
        "+2",
        "-1",
        "007",
        "",
        "x",
        "1.0",
        "\t1",
        "9223372036854775808",
    ]
    values_by_column = {
        "user_id": ids,
        "teaser_id": ids,
        "event_type": [
            "click",
            "impression",
            "impression",
            '"click"',
            "Click",
            " click",
            "",
            '""',
        ],
        "timestamp": [
            "2022-05-05 10:00:00",
            "2022-05-06",
            "2022-05-05T10:00",
            "2022-05-05 10:00Z",
            "2023-01-01T00:30+01:00",
            "2022-12-31 23:30:00-00:30",
            "2022-12-31 23:59:59.999999",
            "2021-12-31T23:59:59.5-23:59",
            "2022-02-30",
            "2022-05-05 24:00",
            "2022-05-05Z",
            "2022",
            "",
        ],
        "device_type": ["mobile", '"tablet; 10"""', "back\\slash", "", "x" * 20_000],
        "country": ["DE", "FR", "NA", "null", "", '"Tür;kiye"', "DE "],
    }
    headers = {
        "big.csv": CSV_HEADER,
        "quoted & ü/50%+.csv": ";".join(
            f'"{name}"' for name in reversed(CSV_HEADER.split(";"))
        ),
        "001": f"extra;{CSV_HEADER};more",
        "": CSV_HEADER,
        "spaced.csv": CSV_HEADER.replace("country", " country"),
        "blank_header.csv": "",
    }
    rows = [("header_only.csv", 1, CSV_HEADER)]
    for file_name, header in headers.items():
        columns = (header or CSV_HEADER).replace('"', "").split(";")
        rows.append((file_name, 5, header))
        for n in range(600 if file_name == "big.csv" else 150):
            fields = [
                random.choice(values_by_column.get(column, ["?"])) for column in columns
            ]
            line = ";".join(fields)
            edge_cases = [
                "",
                " ",
                header,
                CSV_HEADER,
                line + ";surplus",
                ";".join(fields[:-2]),
                '"a;b"',
            ]
            text = line if random.random() > 0.2 else random.choice(edge_cases)
            rows.append((file_name, 6 + n * 5_000, text))
    return rows


def _generate_test_id(random: Random) -> str:
    return _HOT_TEST_ID if random.random() < 0.35 else random.choice(_TEST_IDS)


def _generate_variants(random: Random) -> list[dict]:
    counts = [
        (0, 0),
        (0, 9),
        (5, 5),
        (1, 128),
        (3, 640),
        (85, 1000),
        (102, 1000),
        (100, 1000),
    ]
    counts += [(120, 1000), (10**9, 4 * 10**9)]
    sampled = random.choices(counts, k=random.choice([2, 2, 2, 3, 5]))
    ids = (
        random.choices([-1, 0, 1, 2**40], k=len(sampled))
        if random.random() < 0.3
        else None
    )
    return variants(*sampled, ids=ids)


def _generate_arrival_time(random: Random) -> datetime:
    hours = timedelta(hours=2 * random.randint(150, 270))
    return _MARCH + hours + random.choice([-1, 0, 0, 1]) * _MICROSECOND


def _generate_payload(random: Random) -> dict:
    payload = {
        "test_id": _generate_test_id(random),
        "variants": _generate_variants(random),
        "Extra": [None, 1.5],
    }
    optional_fields = {
        "content_id": ["c", "", 12, "c", "c", None, 1.5, True],
        "msg_timestamp": [
            "2025-03-01 10:00:00",
            "2025-03-01T10:00+02:00",
            None,
            "soon",
            2025,
        ],
    }
    for key, choices in optional_fields.items():
        if random.random() < 0.5:
            payload[key] = random.choice(choices)
    variant = random.choice(payload["variants"])
    fuzz_values = [None, True, -1, 2.5, "7", " 7 ", "7.0", "x", [], {}, 77, 2**63]
    mutation = random.randrange(16)
    if mutation == 0:
        del variant[random.choice(list(variant))]
    elif mutation == 1:
        del payload[random.choice(list(payload))]
    elif mutation == 2:
        payload["variants"].append(random.choice(fuzz_values))
    elif mutation == 3:
        payload[random.choice(list(payload))] = random.choice(fuzz_values)
    elif mutation < 7:
        variant[random.choice(list(variant))] = random.choice(fuzz_values)
    return payload


def _generate_notifications(random: Random) -> list[tuple]:
    malformed_records = [
        None,
        1,
        "x",
        [],
        {},
        {"Sns": None},
        {"Sns": {}},
        {"Sns": {"Message": {}}},
    ]
    malformed_records += [
        make_sns_record(text) for text in ("", "null", '"text"', "[]", "{}]", "{},1")
    ]
    malformed_envelopes = [
        "",
        "[]",
        "null",
        "{}",
        '{"Records": {}}',
        '{"records": [1]}',
        '{"Records": []} x',
    ]

    def generate_envelope() -> str:
        records = [
            (
                make_sns_record(_generate_payload(random))
                if random.random() > 0.1
                else random.choice(malformed_records)
            )
            for _ in range(random.choice([0, 1, 1, 1, 2, 12]))
        ]
        return json.dumps({"Records": records}, indent=random.choice([None, 2]))

    envelopes = malformed_envelopes + [generate_envelope() for _ in range(250)]
    return [
        (7 * n - 50, _generate_arrival_time(random), f"r{n % 200}", text)
        for n, text in enumerate(envelopes)
    ]


def _generate_messages(random: Random) -> list[tuple]:
    invalid_variants = [
        None,
        [],
        variants((1, 2)),
        [*variants((1, 2)), None],
        variants((3, 2), (1, 2)),
    ]
    invalid_variants += [
        variants((1, 2), (None, 2)),
        variants((1, 2), (1, 2), ids=[0, None]),
    ]
    rows = []
    for n in range(900):
        msg_timestamp = random.choice(
            [
                None,
                _MARCH,
                _generate_arrival_time(random),
                _generate_arrival_time(random),
            ]
        )
        rows.append(
            (
                2**60 + n,
                _generate_arrival_time(random),
                random.choice([None, "again", f"m{n}", f"m{n // 3}"]),
                _generate_test_id(random) if random.random() > 0.02 else None,
                random.choice([None, "", "hot", "hot", "Hot", f"c{n % 30}"]),
                (
                    _generate_variants(random)
                    if random.random() > 0.08
                    else random.choice(invalid_variants)
                ),
                msg_timestamp,
            )
        )
    return rows


def _results(random: Random) -> list[tuple]:
    cutoff = datetime(2024, 9, 1, tzinfo=UTC)
    return [
        (
            test_id,
            random.choice(["", "name "]),
            random.choice([None, _MARCH, _generate_arrival_time(random)]),
            random.choice([None, None, 0, 1, 99]) if test_id != _HOT_TEST_ID else None,
            json.dumps(_generate_payload(random)) if random.random() > 0.1 else None,
            cutoff - timedelta(days=9),
            cutoff
            + (random.choice([-1, 0, 1]) if test_id != _HOT_TEST_ID else 0)
            * _MICROSECOND,
        )
        for test_id in [
            _HOT_TEST_ID,
            *_TEST_IDS[::2],
            *(f"done:::{n % 3}:::{n}" for n in range(150)),
        ]
    ]


def _snapshots(random: Random) -> list[tuple]:
    test_ids = [*_TEST_IDS[::3], *(f"done:::{n % 3}:::{n}" for n in range(10, 160))]
    keys = [(test_id, n) for test_id in test_ids for n in range(random.randint(1, 4))]
    keys += [(_HOT_TEST_ID, n) for n in range(-5, 200)]
    counts = [
        (0, 0),
        (0, 40),
        (5, 5),
        (9, 3),
        (-1, 3),
        (1, -3),
        (30, 900),
        (10**8, 3 * 10**9),
    ]
    rows = []
    for n, (test_id, variant_id) in enumerate(keys):
        clicks, views = random.choice([*counts, (1, 2), (random.randint(0, 99), 500)])
        ctr_ppm = round(1e6 * clicks / views) if views > 0 else 0
        ctr = Decimal(ctr_ppm + random.choice([0, 0, 0, 1, 2])).scaleb(-6)
        rows.append((3 * n - 9, test_id, variant_id, views, clicks, ctr, _MARCH))
    return rows
