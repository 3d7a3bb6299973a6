"""Small input tables covering edge cases. All entities and values are synthetic test data."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta
from random import Random

NAN, INF = math.nan, math.inf
BASE_TIMESTAMP = datetime(2024, 1, 30, 22, tzinfo=UTC)

TEMPERATURE_HEADER = "entity,code,year,near_surface_temperature_anomaly"
SEA_LEVEL_HEADER = (
    "entity,code,day,sea_level_church_and_white_2011,sea_level_uhslc,sea_level_average"
)

ENTITY_CODES = {
    "World": "WRL",
    "Northern Hemisphere": "NOR",
    "Southern Hemisphere": "SOU",
    "nan": "nan",
    'Coast, "East"': "007",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE} Bay": "CAF",
    "Cafe\N{COMBINING ACUTE ACCENT} Bay": "CAF",
    " CAF\N{LATIN CAPITAL LETTER E WITH ACUTE}  bay": "007",
    "\N{WATER WAVE} Isle": "ISL",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A} Isle": "ISL",
    "Long " * 300: "nan",
}


def timestamp_at(minutes: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate all eight input tables deterministically from the seed."""
    rng = Random(seed)
    temperature = _generate_staged_temperature(rng)
    sea_level = _generate_staged_sea_level(rng)
    return {
        "stg_temperature": temperature,
        "stg_sea_level": sea_level,
        "temperature_extract": _to_extract_rows(
            rng, temperature[::3] + _generate_staged_temperature(rng)
        ),
        "sea_level_extract": _to_extract_rows(
            rng, sea_level[::3] + _generate_staged_sea_level(rng)
        ),
        "temperature_updates": _to_feed_rows(rng, _generate_staged_temperature(rng)),
        "sea_level_updates": _to_feed_rows(rng, _generate_staged_sea_level(rng)),
        "indicator_readings": _generate_indicator_readings(rng),
        "landed_files": landed_files(),
    }


def landed_files() -> list[tuple]:
    """Return valid and deliberately corrupted files. Paths repeat every 3 files, timestamps every 6."""
    temperature = [
        f"{TEMPERATURE_HEADER}\nWorld,WRL,1990,0.5\nWorld,WRL,1990,0.5\n",
        f'\N{BYTE ORDER MARK}{TEMPERATURE_HEADER}\r\n\r\n"a,""b""\r\nc",NA,1995.0, +1. \r\nshort',
        "note,year,code,entity,near_surface_temperature_anomaly,year\nx,junk,007,,0x1p2,0.5",
        f'{TEMPERATURE_HEADER}\nA,A,"1987.5",1\nA,A,1e19,1\nA,A,1988,1,surplus\nA,A,1989,1',
        f'{TEMPERATURE_HEADER}\nA,A,inf,1\n5" gauge,A,2000,-inf\n',
        f'{TEMPERATURE_HEADER}\nA,A,1990,1\n"never closed,A,1991,1\nA,A,1992,1\n',
        f"\n\n{TEMPERATURE_HEADER}",
        "Entity,code ,period,near_surface_temperature_anomaly\nA,A,1990,1",
        "entity,year,extra,extra,,ENTITY\nA,1990,1,1,,",
        "<html>\n<body>Not found</body>\n</html>",
        "",
        "\r\n\n",
        None,
    ]
    sea_level = [
        f"{SEA_LEVEL_HEADER}\nA,A,1994-6-1,1,3,2\nA,A,,1,,1\n,,,,,\n",
        f"{SEA_LEVEL_HEADER}\nA,A,2020-02-30,1,3,2\nA,A, 2020-02-03,1,3,2\n",
        f'{SEA_LEVEL_HEADER}\nA,A,2020-02-29,"0,42",2.25d,.5',
        "entity,code,date,sea_level_church_and_white_2011,sea_level_uhslc,blend\n",
        f'{SEA_LEVEL_HEADER},"never closed\nA,A,2020-02-29,1,3,2\n',
    ]
    files = [
        *(("temperature", content) for content in temperature),
        *(("sea_level", content) for content in sea_level),
        ("rainfall", temperature[0]),
    ]
    return [
        (
            file_id,
            dataset,
            f"raw/{file_id % 3}.csv",
            timestamp_at(-(file_id % 6)),
            content,
        )
        for file_id, (dataset, content) in enumerate(files)
    ]


def _maybe_corrupt(rng: Random, value: float, *outliers: float) -> float | None:
    edge_case_values = [None, None, NAN, INF, -INF, 0.0, -0.0, *outliers]
    return rng.choice(edge_case_values) if rng.random() < 0.08 else value


def _sample_with_duplicates(rng: Random, times: list) -> list:
    sampled = [time for time in times if rng.random() < 0.93]
    return sampled + rng.sample(sampled, len(sampled) // 12)


def _generate_staged_temperature(rng: Random) -> list[tuple]:
    years = [None, -15, 1849, 1850, 1851, *range(1968, 2024), 2099, 2100]
    rows = []
    for entity, code in ENTITY_CODES.items():
        for year in _sample_with_duplicates(rng, years):
            trend = 0.03 * (max(year or 0, 1968) - 1968)
            value = round(trend + rng.gauss(0, 0.15), 2)
            rows.append((entity, code, year, _maybe_corrupt(rng, value, -99.99, 10.0)))
    rows += [("Flat", "FLT", year, 0.1) for year in range(1975, 2022)]
    rows += [("Ramp", "RMP", year, (year - 1990) / 8) for year in range(1975, 2022)]
    rows += [("Short", "FLT", 2001, 1.5), ("Blank", "nan", 2001, None)]
    return rows + rows[::40]


def _generate_staged_sea_level(rng: Random) -> list[tuple]:
    days = [
        date(year, month, 15)
        for year in range(1975, 2023)
        for month in (1, 3, 6, 9, 12)
    ]
    days += [
        None,
        date(1500, 3, 1),
        date(1880, 12, 31),
        date(2000, 2, 29),
        date(2100, 1, 1),
    ]
    rows = []
    for offset, (entity, code) in enumerate(
        list(ENTITY_CODES.items())[::2] + [("nan", "nan")]
    ):
        for day in _sample_with_duplicates(rng, days):
            trend = 3 * (max(day.year if day else 0, 1975) - 1975) - 20 * offset
            church_white = round(trend + rng.gauss(0, 6), 1)
            uhslc = round(church_white + 4 * offset + rng.gauss(0, 1), 1)
            levels = (church_white, uhslc, round((church_white + uhslc) / 2, 2))
            rows.append(
                (
                    entity,
                    code,
                    day,
                    *(_maybe_corrupt(rng, level, -9999.0) for level in levels),
                )
            )
    rows += [("Flat", "FLT", day, 7.0, None, None) for day in days]
    rows += [
        ("Ramp", "RMP", day, None, 1.0, 2.0 * day.year - 4000) for day in days[:200]
    ]
    rows += [("Lone Gauge", "LON", date(1700, 1, 1), 1.0, None, None)]
    return rows + rows[::40]


def _to_extract_rows(rng: Random, rows: list[tuple]) -> list[tuple]:
    def format_raw_value(value) -> str | None:
        if value is None or value == "nan":
            return rng.choice([None, "", "NA", "null", "#N/A"])
        if isinstance(value, date):
            return rng.choice(
                [value.isoformat(), f"{value.year}-{value.month}-{value.day}"]
            )
        if isinstance(value, str) or rng.random() < 0.85:
            return str(value)
        return rng.choice(
            [f" {value:+}\t", f"{value:.6E}", f"{value:.2f}", "0,42", "2.25d"]
        )

    return [tuple(map(format_raw_value, row)) for row in rows] + [
        (None,) * len(rows[0])
    ]


def _to_feed_rows(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Generate updates with revisions, timestamp ties, late arrivals, null keys and replays."""
    sampled = rng.choices(rng.sample(rows, 150), k=400)
    updates = []
    for update_id, (entity, code, time, *measures) in enumerate(sampled):
        if rng.random() < 0.6:
            measures = rng.choice(rows)[3:]
        key = [None if rng.random() < 0.04 else part for part in (entity, code, time)]
        published = 15 * rng.randrange(40) + rng.choice([0, 0, 0, 90_000])
        received = published + rng.choice([-0.001, 0.5, 60, 60.001, 40_000])
        updates.append(
            (
                update_id,
                timestamp_at(published),
                timestamp_at(received),
                *key,
                *measures,
            )
        )
    return updates + updates[::9]


def _generate_indicator_readings(rng: Random) -> list[tuple]:
    days = [
        None,
        *(date(year, month, 28) for year in range(1985, 2023) for month in (6, 12)),
    ]
    return [
        (entity, None, indicator, day, _maybe_corrupt(rng, round(rng.uniform(1, 9), 1)))
        for entity in (None, "nan", "World", "Flat")
        for indicator in ("co2_emissions", "Ice extent", "temperature")
        for day in _sample_with_duplicates(rng, days)
    ]
