"""Season forecasts against full enumeration of a small, made-up league."""

from __future__ import annotations

from itertools import product
from math import exp, factorial

import pytest

from starforge.plans import forecast

COLUMNS = ("game_id long, competition_id string, season int, home_club_id long, away_club_id long, "
           "home_club_goals int, away_club_goals int, home_mean double, away_mean double")
SCORED = [(1, 2, 2, 0), (2, 3, 1, 1), (3, 1, 2, 1), (4, 1, 0, 1)]
OPEN = [(2, 1, 1.4, 0.9), (3, 2, 0.7, 1.2)]


def final_table(results):
    table = {}
    for home, away, a, b in results:
        for club, own, other in ((home, a, b), (away, b, a)):
            row = table.setdefault(club, [0, 0, 0])
            row[0] += 3 * (own > other) + (own == other)
            row[1] += own - other
            row[2] += own
    return table


def enumerated():
    """Expected points and chance of finishing first of each club, over all scores up to nine goals."""
    points, first = dict.fromkeys((1, 2, 3, 4), 0.0), dict.fromkeys((1, 2, 3, 4), 0.0)
    means = [m for match in OPEN for m in match[2:]]
    for goals in product(range(10), repeat=4):
        chance = 1.0
        for mean, n in zip(means, goals):
            chance *= exp(-mean) * mean**n / factorial(n)
        table = final_table(SCORED + [(*OPEN[0][:2], *goals[:2]), (*OPEN[1][:2], *goals[2:])])
        first[max(table, key=lambda club: (*table[club], -club))] += chance
        for club, row in table.items():
            points[club] += chance * row[0]
    return points, first


def test_forecast_equals_full_enumeration(spark):
    rows = [(n, "L", 2025, home, away, a, b, 9.0, 9.0) for n, (home, away, a, b) in enumerate(SCORED)]
    rows += [(10 + n, "L", 2025, home, away, None, 5 if n else None, a, b) for n, (home, away, a, b) in enumerate(OPEN)]
    rows += [(20, None, 2025, 7, 8, 1, 1, 1.0, 1.0)]  # finished level: the smaller id is first
    got = {r["club_id"]: r for r in forecast.forecast(spark.createDataFrame(rows, COLUMNS)).collect()}
    points, first = enumerated()
    for club in points:
        assert got[club]["expected_points"] == pytest.approx(points[club], abs=1e-3)
        assert got[club]["first_probability"] == pytest.approx(first[club], abs=0.02)
    assert {c: (r["points"], r["open_matches"]) for c, r in got.items()} == {
        1: (6, 1), 2: (1, 2), 3: (4, 1), 4: (0, 0), 7: (1, 0), 8: (1, 0)}
    assert sum(got[c]["first_probability"] for c in points) == pytest.approx(1, abs=1e-9)
    assert (got[7]["first_probability"], got[8]["first_probability"], got[7]["expected_points"]) == (1, 0, 1)


def test_forecast_of_raw_games(spark, tmp_path):
    raw = [(1, "L", 2025, "2026-01-01", 1, 2, "3", "0"), (2, "L", 2025, "2026-01-02", 2, 1, "0.0", "2"),
           (3, "L", 2025, "2026-06-01", 1, 9, "NA", None), (4, "L", 2025, "2026-06-01", 1, None, None, None),
           (5, "L", 2026, "2026-08-01", 1, 2, None, None), (6, "L", 2024, "2025-01-01", 5, 6, "1", "1")]
    games = spark.createDataFrame(raw, "game_id long, competition_id string, season int, date string, home_club_id long, "
                                       "away_club_id long, home_club_goals string, away_club_goals string")
    got = {r["club_id"]: r for r in forecast.season_forecast(spark, games, str(tmp_path / "fit")).collect()}
    assert {c: (r["points"], r["open_matches"]) for c, r in got.items()} == {1: (6, 1), 2: (0, 0), 9: (0, 1)}
    assert got[1]["first_probability"] == 1 and 7 < got[1]["expected_points"] < 9
    assert forecast.season_forecast(spark, games.limit(0), str(tmp_path / "none")).count() == 0
