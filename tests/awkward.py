"""Generate a small edge-case dataset with frequent ties, duplicates, gaps and malformed input.

All data is synthetic, including the deliberately corrupted bodies.
"""

import json
import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import cycle
from pathlib import Path

from tests.support import CATALOG, at, day, make_date_range, deliver, months

ENTITIES = ["Ñandú", "ñandú", "d'Or ", "", "a/b=c%", "𝔘nion"]

# One code maps to two indicators, two indicators share a table, and one profile is unknown.
EXTRA_INDICATORS = [
    ("dolar_acuerdo", "USD", "daily_price", "dolar_acuerdo"),
    ("euro_observado", "EUR", "daily_price", "dolar_acuerdo"),
    ("cobre", "CU", "weekly_price", "cobre_semanal"),
]
UNLISTED = [("uf_diario ", "uf"), ("dólar/observado", "USD "), ("", "")]

EDGE_CASE_DATES = [
    *("31-12-2014", "1-1-2999"),
    *(
        "31-02-2024",
        "2024-01-05",
        "05-01-24",
        " 05-01-2024",
        "05-01-2024\n",
        "٠٥-٠١-٢٠٢٤",
        "01-01-0000",
        "",
        None,
        5,
    ),
]
EDGE_CASE_VALUES = [
    *("1,234", ",5", "5,", " -2,5E2 ", "+.5e-1", 12.5, 7),
    *("1.234,56", "NaN", "1d", "0x1p3", "1e999", "\t1", "", None, True),
]
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "<html></html>",
    '{"Series":{"Obs":null}}',
    ' { "Series" : { "Obs" : [ ] } }\n',
    '{"Series":{}}',
    '{"Series":null}',
    '{"Series":[{"Obs":[]}]}',
    '{"Series":"{\\"Obs\\":[]}"}',
    '{"series":{"Obs":[]}}',
    '{"Series":{"obs":[]}}',
    '{"Series":{"Obs":{}}}',
    '{"Series":{"Obs":"[]"}}',
    '{"Series":{"Obs":""}}',
    '{"Series":{"Obs":0}}',
    '[{"Series":{"Obs":[]}}]',
    "{'Series':{'Obs':[]}}",
    '{"Series":{"Obs":[]}} and more',
    '{"Series":{"Obs":[]}}]}',
    '{"Series":{"Obs":[]}},{"Series":{"Obs":[]}}',
    '{"Series":{"Obs":[{"indexDateString":"01-02-2024","value":"1"}]}',
    '{"Series":{"Obs":[1,null,"x",[2],{},{"indexDateString":"1-2-2024","value":2.5}]}}',
]
EDGE_CASE_ARCHIVES = [
    "",
    "[",
    "[]",
    "[{}]",
    "[null]",
    "[1]",
    '{"fecha":"2024-01-05","valor":1}',
    '[{"fecha":"2024-01-05","valor":1}] and more',
    '[{"fecha":"2024-01-05","valor":"1"},{"valor":2,"fecha":"2024-01-06x"},{"fecha":"2024-01-07","valor":[3]}]',
    '[{"fecha":"2024-02-30","valor":1},{"fecha":"2024-1-5","valor":1},{"fecha":"2024-01-06","valor":3}]',
    '[{"fecha":"2025-01-01T00:00:00.000","valor":1}]',
]


def _make_ground_truth(rng: random.Random, indicator: str) -> list[tuple[date, float]]:
    if indicator.startswith(("uf", "d", "euro")) and "desempleo" not in indicator:
        dates = [
            *months(2022, 21),
            *make_date_range("2023-12-20", 25),
            *make_date_range("2024-10-20", 75),
        ]
    else:
        dates = months(2018, 85)[:: 3 if "desempleo" in indicator else 1]
        dates = sorted(
            dates
            + [
                month_start + timedelta(days=27)
                for month_start in rng.sample(dates[:-1], 2)
            ]
        )
    low, high = (-0.5, 1.5) if indicator == "ipc_variacion_mensual" else (90, 110)
    flatline_dates = make_date_range("2024-12-07", 26) if rng.random() < 0.6 else []
    published_dates = [dt for dt in dates if rng.random() > 0.015]
    return [
        (dt, float(high) if dt in flatline_dates else round(rng.uniform(low, high), 3))
        for dt in published_dates
    ]


def _sample_download(rng: random.Random, ground_truth: list, as_of: date) -> list:
    """Simulate one download: a recent range of points with some values revised, corrupted or duplicated."""
    available = [point for point in ground_truth if point[0] <= as_of]
    points = []
    for dt, value in available[rng.choice([0, 0, -35, -4]) :]:
        altered_values = [
            round(value + 1, 3),
            round(value * 10, 3),
            0.0,
            -value,
            None,
            math.nan,
            math.inf,
            -math.inf,
        ]
        for _ in range(rng.choice([1] * 12 + [2, 3])):
            points.append(
                (dt, rng.choice(altered_values) if rng.random() < 0.06 else value)
            )
    if rng.random() < 0.2:
        points.append(
            (rng.choice([None, as_of + timedelta(days=1)]), rng.choice([None, 1.0]))
        )
    rng.shuffle(points)
    return points


def _finite_or_none(value: float | None) -> float | None:
    return value if value is not None and math.isfinite(value) else None


def _make_response_body(rng: random.Random, points: list) -> str:
    elements = [
        {
            "indexDateString": dt and f"{dt.day}-{dt.month:02d}-{dt.year}",
            "value": str(value).replace(".", ","),
        }
        for dt, value in points
    ]
    for element in rng.sample(elements, min(len(elements), 2)):
        element["value"] = rng.choice(EDGE_CASE_VALUES)
    elements.append(
        {
            "indexDateString": rng.choice(EDGE_CASE_DATES),
            "value": rng.choice(EDGE_CASE_VALUES),
        }
    )
    return json.dumps({"note": {"Obs": 1}, "Series": {"Obs": elements, "title": "]}"}})


def _sample_download_times(rng: random.Random) -> list[datetime]:
    dates = [
        "2024-01-05",
        "2024-06-05",
        "2024-11-05",
        "2024-11-06",
        "2024-11-30",
        "2024-12-05",
        "2024-12-31",
    ]
    times = ["00:00:00", "12:30:00.000001", "23:59:59.999999"]
    return [at(f"{rng.choice(dates)} {rng.choice(times)}") for _ in range(5)]


def _make_request(
    rng: random.Random, answered_at: datetime
) -> tuple[date | None, date | None, datetime]:
    """Return a possibly open-ended or reversed date range, and a request time that may be on the timeout boundary."""
    start = rng.choice([None, *make_date_range("2024-03-01", 12)])
    end = rng.choice([None, day("2024-03-06")])
    if start:
        end = start + timedelta(days=rng.randint(-1, 2))
    return (
        start,
        end,
        answered_at - timedelta(seconds=rng.choice([0, 1, 1, 30, 30.000001, 400, -1])),
    )


def _make_archive_body(points: list) -> str:
    return json.dumps(
        [
            {"fecha": dt and f"{dt}T00:00:00.000", "valor": _finite_or_none(value)}
            for dt, value in points
        ]
    )


def _sample_series(rng: random.Random) -> list[tuple[str, str, str]]:
    sample_rates = {entry[:2]: 0.9 for entry in CATALOG} | {
        entry[:2]: 0.4 for entry in EXTRA_INDICATORS + UNLISTED
    }
    return [
        (entity, *names)
        for entity in ENTITIES
        for names, rate in sample_rates.items()
        if rng.random() < rate
    ]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = defaultdict(list)
    request_id = 0
    edge_case_bodies = cycle(EDGE_CASE_BODIES)
    edge_case_archives = cycle(EDGE_CASE_ARCHIVES)
    for entity, indicator, code in _sample_series(rng):
        ground_truth = _make_ground_truth(rng, indicator)
        cutoff = day(
            rng.choice(
                ["2010-01-01", "2024-01-03", "2024-11-03", "2024-11-03", "2024-12-31"]
            )
        )
        tables["stored_values"] += [
            (entity, indicator, *point)
            for point in _sample_download(rng, ground_truth, cutoff)
        ]
        for downloaded_at in _sample_download_times(rng):
            points = _sample_download(rng, ground_truth, downloaded_at.date())
            tables["observations"] += [
                (entity, *point, code, downloaded_at, indicator) for point in points
            ]

            request_id += rng.randint(1, 3)
            if rng.random() < 0.95:
                tables["fetch_requests"].append(
                    (request_id, entity, code, *_make_request(rng, downloaded_at))
                )
            status = rng.choice([200] * 9 + [399, 400, None])
            n_copies = rng.choice([0, 1, 1, 1, 1, 3])
            body = (
                next(edge_case_bodies)
                if rng.random() < 0.25
                else _make_response_body(rng, points)
            )
            tables["payloads"] += [
                (request_id, entity, code, downloaded_at, status, body)
            ] * n_copies

            suffix = rng.choice([".json"] * 9 + [".json.tmp"])
            name = f"{request_id}/{entity}/raw/{indicator}/{downloaded_at:%Y%m%d_%H%M%S}{suffix}"
            body = (
                next(edge_case_archives)
                if rng.random() < 0.2
                else _make_archive_body(points)
            )
            tables["snapshot_files"].append((name, entity, body))

    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            deliver(folder, **{name: rows[part::3]})
    return deliver(folder, series_catalog=CATALOG + EXTRA_INDICATORS)
