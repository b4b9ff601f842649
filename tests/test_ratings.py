"""Form and influence of clubs against a plain scan and a dense solution, on games made up for the test."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest

from starforge.plans import ratings

SCHEMA = ("game_id long, competition_id string, season int, date date, home_club_id long, away_club_id long, "
          "home_club_goals int, away_club_goals int")


def made_up_games(n, clubs, seed):
    rng = random.Random(seed)
    start = datetime.date(2020, 1, 1)
    return [(i, "L", 2020, start + datetime.timedelta(rng.randrange(900)), rng.choice([*clubs, None]), rng.choice(clubs),
             *rng.choices([None, 0, 1, 2, 3], k=2))
            for i in rng.sample(range(10 * n), n)]


def test_form_equals_a_plain_scan(spark):
    games = made_up_games(700, range(12), 1)
    record, want = {}, {}
    for game_id, _, _, _, home, away, a, b in sorted(games, key=lambda g: (g[3], g[0])):
        row = [home, away]
        for club in (home, away):
            last = record.get(club, [])[-5:]
            row += [None, None] if club is None else [len(last), sum(last)]
        want[game_id] = tuple(row)
        if a is not None and b is not None and home != away:
            for club, points in ((home, 3 * (a > b) + (a == b)), (away, 3 * (b > a) + (a == b))):
                record.setdefault(club, []).append(points)
    got = ratings.club_recent_form(spark.createDataFrame(games, SCHEMA)).collect()
    assert {r["game_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(games)


def test_influence_equals_a_dense_solution(spark, tmp_path):
    games = made_up_games(60, range(15), 2) + [(9999, "L", 2020, None, 98, 99, 1, 1)]  # two clubs with a draw only
    played = [g for g in games if None not in g[4:] and g[4] != g[5]]
    clubs = sorted({c for g in played for c in g[4:6]})
    beat = np.zeros((len(clubs), len(clubs)))
    for *_, home, away, a, b in played:
        if a != b:
            beat[clubs.index(home if a > b else away), clubs.index(away if a > b else home)] += 1
    losses = beat.sum(axis=0)
    passes = np.where(losses > 0, beat / np.maximum(losses, 1), 1 / len(clubs))
    want = np.linalg.solve(np.eye(len(clubs)) - 0.85 * passes, np.full(len(clubs), 0.15 / len(clubs)))
    got = {r["club_id"]: r for r in ratings.club_influence(spark, spark.createDataFrame(games, SCHEMA), str(tmp_path)).collect()}
    assert sorted(got) == clubs and sum(r["influence"] for r in got.values()) == pytest.approx(1, rel=1e-3)
    for i, club in enumerate(clubs):
        assert got[club]["influence"] == pytest.approx(want[i], rel=1e-3)
        assert (got[club]["wins"], got[club]["losses"]) == (beat[i].sum(), losses[i])
