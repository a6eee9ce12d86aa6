"""Generators for small input tables with as much dirty data as the schemas allow.

All rows, including the malformed CSV and XML, are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from tests.support import utc
from wattledger.sources.schemas import TYPE_CODES

PLANTS = ["Alpha", "alpha", "Alpha ", 'Öl; "Süd", Block 2', "", "\U0001f3ed", "\uff21"]
AREAS = ["CENTRAL", "north/east = 1", "", "007"]
NULL_OR_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
INVALID_TIMESTAMPS = [
    None,
    "",
    "30.02.2024 10:00",
    "01.02.2024 24:00",
    "01.02.2024 10:60",
    "01.02.2024",
    "01.02.24 10:00",
    " 01.02.2024 10:00",
    "01.02.2024 10:00\n",
    "01.02.2024 10:00:00",
    "001.02.2024 10:00",
    "01.02.0000 10:00",
    "2024-02-01 10:00",
]

# Periods covering every cutoff and one time zone's spring DST gap.
_METER_PERIOD_STARTS = [
    datetime(2023, 3, 11, 22),
    datetime(2023, 12, 31, 20),
    *(datetime(2024, 1, day, 5) for day in range(27, 32)),
    datetime(2024, 2, 5, 5),
    datetime(2024, 2, 10, 20),
]
# Periods spanning both DST transitions, a year boundary and both ends of the exported week.
_FEED_PERIOD_STARTS = [
    utc(2023, 3, 25, 21),
    utc(2023, 10, 28, 21),
    utc(2023, 12, 31, 20),
    *(utc(2024, 1, day, 5) for day in range(27, 32)),
    utc(2024, 2, 4, 13),
    utc(2024, 2, 5, 4),
    utc(2024, 2, 11, 13),
]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    readings = meter_readings(rng)
    borders = [*zip(AREAS, AREAS[1:]), ("007", "007"), ("X", "Y"), ("Y", "X")]
    return {
        "meter_readings": readings,
        "meter_files": _generate_meter_files(rng, readings),
        "plants": [
            *((plant, "CENTRAL", "WX-CENTRAL", "B04") for plant in PLANTS[:3]),
            (PLANTS[3], "", "elsewhere", "B16"),
            (PLANTS[4], "", None, "B16"),
            (PLANTS[5], None, None, None),
            ("Silent", "007", "elsewhere", "B01"),
        ],
        "production_types": [
            ("B16", "Sun Light"),
            ("B18", "Wind"),
            ("B19", "Wind"),
            ("B04", "Gas"),
        ],
        "day_ahead_prices": generate_feed_rows(
            rng, [(area,) for area in AREAS[:3]], 60
        ),
        "grid_load": generate_feed_rows(rng, [(area,) for area in AREAS], 15),
        "area_generation": generate_feed_rows(
            rng,
            [
                (area, code)
                for area in AREAS[:2]
                for code in ("B16", "B18", "B19", "b04")
            ],
            15,
        ),
        "unit_generation": generate_feed_rows(
            rng, list(zip(PLANTS[1:], AREAS)), 60, values=2
        ),
        "border_flows": [
            *generate_feed_rows(rng, borders, 60),
            ("Y", "Island", utc(2024, 2, 5), 0.0, utc(2024, 2, 6)),
        ],
        "installed_capacity": [
            (
                area,
                start,
                *(_random_value(rng) for _ in TYPE_CODES),
                utc(2024, 2, fetch_day),
            )
            for area in AREAS
            for start in (utc(2023, 6, 1), utc(2023, 12, 31, 21), utc(2024, 2, 11, 15))
            for fetch_day in (1, 2)
        ]
        * 2,
        "daily_weather": [
            (location, date(2023, 12, 27) + timedelta(day_offset), _random_value(rng))
            for location in ("WX-CENTRAL", "elsewhere")
            for day_offset in range(48)
            if day_offset % 13 != 12
        ],
        "market_documents": market_documents(rng),
    }


def meter_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for plant in [*PLANTS, None]:
        counter = 1000.0
        for ts in _METER_PERIOD_STARTS[: -1 if plant == "alpha" else None]:
            for _ in range(30 if plant == "Alpha" else 9):
                ts += timedelta(
                    minutes=rng.choice([0, 0, 20] if plant == "Alpha" else [0, 60, 90])
                )
                ts += timedelta(minutes=rng.choice([0, 0, 0, 0, 60]))
                counter += rng.choice(
                    [0, 50, 60, 851, -30, rng.randrange(800) / 8, *range(17, 24)]
                )
                reading = counter - rng.choice([0] * 8 + [100, 300])
                padded_ts = ts.strftime("%d.%m.%Y %H:%M")
                ts_text = rng.choice(
                    [padded_ts, f"{ts.day}.{ts.month}.{ts.year} {ts.hour}:{ts.minute}"]
                )
                row = (
                    plant,
                    ts_text,
                    (
                        rng.choice(NULL_OR_NON_FINITE_VALUES)
                        if rng.random() < 0.06
                        else reading
                    ),
                    ts + timedelta(minutes=rng.choice([1, 60, 61, 20_000])),
                )
                rows += [row] * rng.choice([1, 1, 1, 1, 1, 3])
    rows += [
        ("Alpha", ts_text, 5.0, datetime(2024, 2, 2)) for ts_text in INVALID_TIMESTAMPS
    ]
    rows.append(("Only once", "05.01.2024 10:30", 1.0, datetime(2024, 1, 5, 11)))
    rows += [
        ("New", f"11.02.2024 {hour}:00", 9.0 * hour, datetime(2024, 2, 11, 9))
        for hour in (1, 2)
    ]
    rng.shuffle(rows)
    return rows


def generate_feed_rows(
    rng: random.Random, series_keys: list[tuple], step_minutes: int, values: int = 1
) -> list[tuple]:
    rows = []
    for key in series_keys:
        for start in _FEED_PERIOD_STARTS:
            for minutes in [
                *range(0, step_minutes * 10, step_minutes),
                step_minutes + 7,
            ]:
                for fetch_day in rng.sample([6, 7, 11], rng.choice([0, 1, 1, 1, 2, 3])):
                    measures = [_random_value(rng) for _ in range(values)]
                    row = (
                        *key,
                        start + timedelta(minutes=minutes),
                        *measures,
                        utc(2024, 2, fetch_day),
                    )
                    rows += [row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def market_documents(rng: random.Random) -> list[tuple]:
    def build_element(tag: str, *choices: str | None) -> str:
        text = rng.choice(choices)
        return "" if text is None else f"<{tag}>{text}</{tag}>"

    def build_point(index: int) -> str:
        position = build_element(
            "position", *[f" {index}\n"] * 8, "1", "-2", "1.0", "x", "9" * 12, None
        )
        quantity = build_element(
            "quantity",
            *[str(rng.randrange(9))] * 9,
            "-.5e1",
            "NaN",
            "1e999",
            "1d",
            None,
        )
        return f"<Point>{position}{quantity}</Point>"

    def build_period() -> str:
        start = build_element(
            "start", *[" 2024-02-05T04:00Z"] * 9, "2024-02-30T04:00Z", "2024-02-05", ""
        )
        interval = build_element(
            "timeInterval",
            *[start + build_element("end", "2024-02-05T08:00Z", None)] * 9,
            None,
        )
        resolution = build_element(
            "resolution", *["PT15M"] * 6, "PT60M", "PT1H", "PT" + "9" * 20 + "M", None
        )
        points = "".join(
            build_point(index + 1) for index in range(rng.choice([0, 3, 12, 12]))
        )
        return f"<Period>{interval}{resolution}{points}</Period>"

    def build_body() -> str:
        return "".join(
            f"<TimeSeries>{build_element('psrType', 'B16', ' B18 ', 'B16', None)}"
            f"{''.join(build_period() for _ in range(rng.choice([0, 1, 2, 2])))}</TimeSeries>"
            for _ in range(rng.randint(1, 3))
        )

    def add_namespace_prefix(xml: str) -> str:
        return xml.replace("<", "<m:").replace("<m:/", "</m:")

    payloads = [
        *(
            f'<?xml version="1.0"?><Doc xmlns="urn:example">{build_body()}</Doc>'
            for _ in range(5)
        ),
        *(
            add_namespace_prefix(f'<Doc xmlns:m="urn:example">{build_body()}</Doc>')
            for _ in range(5)
        ),
        add_namespace_prefix(f"<Doc>{build_body()}</Doc>"),
        f"<Doc>{build_body()}</Doc> trailing text",
        f"<Doc>{build_body()}",
        "<Doc><timeseries/><!-- <TimeSeries/> --><![CDATA[<TimeSeries/>]]></Doc>",
        *(f"<Notice>{PLANTS[5] * (length - 17)}</Notice>" for length in (100, 101)),
        "Too many requests",
        " \n",
        "",
        None,
    ]
    documents = [
        (xml, doc_type)
        for xml in payloads
        for doc_type in ("A73", "A75", rng.choice(["A75", "a75"]))
    ]
    return [
        (
            doc_id,
            rng.choice(AREAS[:2]),
            doc_type,
            rng.choice(["A16", ""]),
            utc(2024, 2, 6 + doc_id % 2),
            xml,
        )
        for doc_id, (xml, doc_type) in enumerate(documents)
    ]


def _generate_meter_files(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    def quote_field(text: str) -> str:
        needs_quotes = ";" in text or '"' in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    contents = [
        None,
        "",
        "\n",
        "Timestamp;Kraftwerk;Zaehlerstand",
        "Timestamp,Kraftwerk,Zaehlerstand\n01.02.2024 10:00,Alpha,1",
        "Timestamp;kraftwerk;Zaehlerstand\n01.02.2024 10:00;Alpha;1",
        "Timestamp;Kraftwerk;Zaehlerstand\n01.02.2024 10:00;Only in a file;1",
    ]
    for _ in range(8):
        header = ["Timestamp", "Kraftwerk", "Zaehlerstand", *rng.choice([[], ["Note"]])]
        rng.shuffle(header)
        lines = [";".join(map(quote_field, header))]
        for plant, ts_text, reading, _received_at in rng.sample(readings, 40):
            numeric_edge_cases = [
                "",
                "NaN",
                "nan",
                "1,5",
                "+.5",
                "7.",
                "1e3",
                " 1",
                "1d",
                "Infinity",
            ]
            fields = {
                "Timestamp": (ts_text or "").rstrip("\n"),
                "Kraftwerk": plant or "",
                "Zaehlerstand": rng.choice([str(reading)] * 20 + numeric_edge_cases),
                "Note": rng.choice(["", "by hand; checked", 'the "new" meter']),
            }
            line = ";".join(quote_field(fields[name]) for name in header)
            lines += rng.choice(
                [[line]] * 12 + [[line, line], [""], [line + ";"], ["x"], lines[:1]]
            )
        newline = rng.choice(["\n", "\r\n"])
        contents.append(
            rng.choice(["", "\ufeff"]) + newline.join(lines) + rng.choice(["", newline])
        )
    return [
        (file_id, "export.csv", datetime(2024, rng.choice([1, 3]), 1), content)
        for file_id, content in enumerate([*contents, contents[-1]])
    ]


def _random_value(rng: random.Random) -> float | None:
    return (
        rng.choice(NULL_OR_NON_FINITE_VALUES)
        if rng.random() < 0.1
        else float(rng.randrange(-6, 9))
    )
