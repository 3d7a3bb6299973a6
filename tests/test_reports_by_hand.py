"""Test statistics and quality reports on synthetic tables against hand-computed results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.helpers import assert_same_rows, write_tables
from thermotide.catalogue import discover_queries

JAN_81 = date(1981, 1, 1)
DEC_81 = date(1981, 12, 31)
JAN_82 = date(1982, 1, 1)
JUN_82 = date(1982, 6, 1)
MAR_83 = date(1983, 3, 1)

# Entity A has annual anomalies of 1, 2, 5 and 5, and sea levels of 20 in 1981 and 26 in 1983.
SHORT_SERIES = {
    "stg_temperature": [
        ("A", "X", 1979, 1.0),
        ("A", "X", 1980, 0.5),
        ("A", "X", 1980, 2.0),
        ("A", "X", 1983, 5.0),
        ("A", "X", 1990, 5.0),
        ("A", "X", 1991, None),
        ("a ", "X", 1980, 4.0),
        ("World", "W", 1980, 3.0),
        ("B", "nan", 1980, -99.99),
    ],
    "stg_sea_level": [
        ("A", "X", JAN_81, 10.0, 14.0, 12.0),
        ("A", "X", DEC_81, 20.0, None, None),
        ("A", "X", JAN_82, 28.0, 30.0, 31.0),
        ("A", "X", JUN_82, None, 9.0, None),
        ("A", "X", MAR_83, None, None, 26.0),
        ("A", "X", MAR_83, None, None, 26.0),
    ],
    "temperature_extract": [
        ("A", "X", "1979.0", " 1.25"),
        ("A", "X", "1980", "2"),
        ("A", "", "1984", "1"),
        ("A", None, "1987.5", "NA"),
        ("C", "W", "2000", "0,4"),
    ],
}

A = ("temperature", "A")

# Maps each query name to a filter condition and the expected rows.
SHORT_SERIES_CASES = {
    "annual_sea_level_stats": (
        "true",
        [
            ("A", 1981, 2, 16, 12, 20, 4),
            ("A", 1982, 1, 31, 31, 31, None),
            ("A", 1983, 2, 26, 26, 26, 0),
        ],
    ),
    "decade_summary": (
        "entity = 'A'",
        [
            (*A, 1970, 1, 1, 1, 1, None),
            (*A, 1980, 2, 3.5, 2, 5, 2.5),
            (*A, 1990, 1, 5, 5, 5, 1.5),
            ("sea_level", "A", 1980, 2, 23, 20, 26, None),
        ],
    ),
    "record_years": (
        "true",
        [
            (*A, 1980, 2, 1, 1979),
            (*A, 1983, 5, 2, 1980),
            ("sea_level", "A", 1983, 26, 20, 1981),
        ],
    ),
    "interpolate_missing_years": (
        "is_filled",
        [(*A, 1981, 3, True), (*A, 1982, 4, True), ("sea_level", "A", 1982, 23, True)],
    ),
    "rebased_series": (
        "year = 1983",
        [(*A, 1983, 1979, 1.5, 3.5), ("sea_level", "A", 1983, 1981, 20, 6)],
    ),
    "warming_threshold_crossings": (
        "entity IN ('A', 'B') AND threshold < 2",
        [
            ("A", 1.0, 4, 1979, 1979),
            ("A", 1.5, 2, 1983, 1983),
            ("B", 1.0, 0, None, None),
            ("B", 1.5, 0, None, None),
        ],
    ),
    "trailing_year_sea_level": (
        "true",
        [
            ("A", JAN_81, 1, 12),
            ("A", DEC_81, 2, 16),
            ("A", JAN_82, 2, 25.5),
            ("A", MAR_83, 2, 26),
        ],
    ),
    "readings_with_latest_anomaly": (
        "year(day) > 1981",
        [
            ("A", JAN_82, 31, 1980, 2),
            ("A", MAR_83, 26, 1983, 5),
            ("A", MAR_83, 26, 1983, 5),
        ],
    ),
    "anomaly_spread_by_year": (
        "year <= 1980",
        [(1979, 1, 1, 1, 1, None), (1980, 2, 2.1, 3, 3.9, 1)],
    ),
    "series_coverage": (
        "entity = 'A'",
        [
            (*A, 1979, 1990, 4, 2, 6, 1984),
            ("sea_level", "A", 1981, 1983, 2, 1, 1, 1982),
        ],
    ),
    "repeated_key_report": (
        "true",
        [(*A, "1980", 2, 2, 0.5, 2), ("sea_level", "A", "1983-03-01", 2, 1, 26, 26)],
    ),
    "series_fallback_audit": (
        "true",
        [
            ("A", 1981, DEC_81, "fallback", 2, 2, DEC_81),
            ("A", 1982, JUN_82, "dropped", 2, 1, JAN_82),
            ("A", 1983, MAR_83, "blend", 2, 2, MAR_83),
        ],
    ),
    "blend_consistency_audit": ("true", [("A", JAN_82, 31, 29, 2)]),
    "series_agreement": ("true", [("A", 2, 3, 3, math.sqrt(10))]),
    "entity_spelling_variants": ("true", [("A", "A", 12), ("a ", "A", 1)]),
    "entity_identity_groups": (
        "true",
        [
            ("A", "A", 2),
            ("a ", "A", 2),
            ("B", "B", 1),
            ("C", "C", 2),
            ("World", "C", 2),
        ],
    ),
    "release_revisions": (
        "entity = 'A'",
        [(*A, 1, 2, 1, 1, 0.25), ("sea_level", "A", 0, 3, 0, 0, None)],
    ),
    "coercion_loss_report": (
        "dataset = 'temperature'",
        [
            ("temperature", "entity", 5, 0, 0, 0, None),
            ("temperature", "code", 3, 2, 0, 0, None),
            ("temperature", "year", 4, 0, 0, 1, None),
            ("temperature", "near_surface_temperature_anomaly", 3, 1, 1, 0, "0,4"),
        ],
    ),
}

# World and Bay warm by 0.01 °C per year, and Bay has a 1 °C step change in 2008. Bay's sea level
# is 7 mm plus 3 mm per degree. Cape's sea level follows a quadratic trend.
YEARS = range(1991, 2021)
BAY_ANOMALIES = {year: (year - 2000) / 100 + (year >= 2008) for year in YEARS}
CAPE_LEVELS = {year: 2 * (year - 2000) + (year - 2000) ** 2 / 2 for year in YEARS}
GAUGE_READINGS = {
    date(2000, month, 1): level for month, level in enumerate([4, 4, 4, 4, 400, 10], 1)
}
LONG_SERIES = {
    "stg_temperature": [
        *(("World", "W", year, (year - 2000) / 100) for year in YEARS),
        *(("Bay", "B", year, BAY_ANOMALIES[year]) for year in YEARS),
    ],
    "stg_sea_level": [
        *(
            ("Bay", "B", date(year, 7, 1), None, None, 7 + 3 * BAY_ANOMALIES[year])
            for year in YEARS
        ),
        *(
            ("Cape", "C", date(year, 7, 1), CAPE_LEVELS[year], None, None)
            for year in YEARS
        ),
        *(
            ("Gauge", "G", day, None, None, level)
            for day, level in GAUGE_READINGS.items()
        ),
    ],
}

# All 435 pairwise slopes over 30 years are positive. For Bay, 214 pairs do not span the step
# change; the median slope comes from a pair 27 years apart that does.
Z_SCORE = 434 / math.sqrt(30 * 29 * 65 / 18)

LONG_SERIES_CASES = {
    "temperature_sea_level_correlation": (
        "true",
        [("Bay", "all", 30, 1, 3, 7), ("Bay", "reporting", 28, 1, 3, 7)],
    ),
    "detrended_correlation": ("true", [("Bay", 30, 1, 29, 1)]),
    "lagged_correlation": (
        "is_best OR pair_count <> 30 - lag_years",
        [("Bay", 0, 30, 1, True)],
    ),
    "rolling_correlation": (
        "true",
        [("Bay", 1990 + n, n, 1, 3) for n in range(20, 31)],
    ),
    "rank_correlation": ("true", [("Bay", 30, 1, 1)]),
    "indicator_correlation_matrix": (
        "true",
        [("Bay", "sea_level", "temperature", 30, 1)],
    ),
    "warming_trend_test": (
        "true",
        [("World", 30, 0.01, 435, Z_SCORE), ("Bay", 30, 0.01 + 1 / 27, 435, Z_SCORE)],
    ),
    "warming_rate_ranking": (
        "true",
        [("Bay", 28, 0.633662, 1, 0.533662), ("World", 28, 0.1, 2, 0)],
    ),
    "temperature_break_year": ("true", [("Bay", 30, 2008, 1)]),
    "sea_level_acceleration": ("entity <> 'Bay'", [("Cape", 30, 7.5, 2, 1)]),
    "deseasonalised_sea_level": (
        "seasonal_effect IS NOT NULL",
        [
            ("Gauge", day, level, level - 71, 71)
            for day, level in GAUGE_READINGS.items()
        ],
    ),
    "sea_level_spikes": ("true", [("Gauge", date(2000, 5, 1), 400, 4, 396)]),
    "stuck_reading_runs": (
        "true",
        [("Gauge", date(2000, 1, 1), date(2000, 4, 1), 4, 4)],
    ),
}


@pytest.mark.parametrize("name", SHORT_SERIES_CASES | LONG_SERIES_CASES)
def test_report_matches_hand_computed_results(spark, tmp_path, name):
    condition, expected = (SHORT_SERIES_CASES | LONG_SERIES_CASES)[name]
    data_dir = write_tables(
        tmp_path, SHORT_SERIES if name in SHORT_SERIES_CASES else LONG_SERIES
    )
    assert_same_rows(
        discover_queries()[name](spark, data_dir).filter(condition), expected
    )
