"""The hand-derived rows of all eleven star tables, from CSV inputs."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from fixtures import EXPECTED, write_inputs
from starforge.plans import natural_star, surrogate_star
from starforge.sources import inputs
from starforge.sources.tables import read_csv


def typed(spark, folder):
    raw = {n: read_csv(spark, os.path.join(folder, f"{n}.csv")) for n in ("games", "clubs", "competitions", "players")}
    return (inputs.typed_games(raw["games"]), inputs.typed_clubs(raw["clubs"]),
            inputs.typed_competitions(raw["competitions"]), inputs.typed_players(raw["players"]))


@pytest.fixture()
def stars(spark, tmp_dir):
    games, clubs, comps, players = typed(spark, write_inputs(tmp_dir))
    out = {f"surrogate_{k}": v for k, v in surrogate_star.build(games, clubs, comps).items()}
    out.update({f"natural_{k}": v for k, v in natural_star.build(games, players, clubs).items()})
    return out


@pytest.mark.parametrize("table", sorted(EXPECTED))
def test_golden_rows(stars, table):
    assert Counter(tuple(r) for r in stars[table].collect()) == Counter(EXPECTED[table])
