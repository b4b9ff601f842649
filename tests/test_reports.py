"""Approximate reports stay within their error bounds; quality reports count what they should."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from starforge.functions import columns as C
from starforge.plans import analytics, quality
from starforge.plans.surrogate_star import load_games
from starforge.sources.tables import read_table


def test_distinct_opponents_within_five_percent(spark, sf01):
    games = load_games(spark, sf01)
    got = {r["club_id"]: (r["matches"], r["opponents_estimate"]) for r in analytics.approx_distinct_opponents(games).collect()}
    sides = games.select(F.explode(F.array(
        F.struct(F.col("home_club_id").alias("c"), F.col("away_club_id").alias("o")),
        F.struct(F.col("away_club_id").alias("c"), F.col("home_club_id").alias("o")))).alias("s")).select("s.*")
    exact = {r["c"]: (r["m"], r["d"]) for r in sides.where("c IS NOT NULL").groupBy("c").agg(
        F.count(F.lit(1)).alias("m"), F.countDistinct("o").alias("d")).collect()}
    assert set(got) == set(exact)
    for club, (m, est) in got.items():
        assert m == exact[club][0]
        assert abs(est - exact[club][1]) <= 0.05 * exact[club][1] + 1e-9


def test_goal_quantiles_rank_within_one_percent(spark, sf01):
    games = load_games(spark, sf01)
    got = {r["competition_id"]: r for r in analytics.approx_goal_quantiles(games).collect()}
    scored = games.where(C.scored("home_club_goals", "away_club_goals")).select(
        "competition_id", (F.col("home_club_goals") + F.col("away_club_goals")).alias("v"))
    values = {}
    for r in scored.collect():
        values.setdefault(r["competition_id"], []).append(r["v"])
    assert set(got) == set(values)
    for comp, vs in values.items():
        n = len(vs)
        assert got[comp]["scored_matches"] == n
        tol = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            rank = sum(1 for v in vs if v <= got[comp][col])
            assert got[comp][col] in vs
            achievable = any(abs(sum(1 for v in vs if v <= x) - q * n) <= tol for x in set(vs))
            if achievable:
                assert abs(rank - q * n) <= tol
            else:
                assert sum(1 for v in vs if v < got[comp][col]) <= q * n + tol and rank >= q * n - tol


def test_busiest_clubs_meet_the_heavy_hitter_bounds(spark, sf01):
    games = read_table(spark, sf01, "games")
    n = games.count()
    got = {r["club_id"]: r["appearances_estimate"] for r in analytics.busiest_clubs(games).collect()}
    counts = {r[0]: r[1] for r in games.select(F.explode(F.array("home_club_id", "away_club_id")).alias("c"))
              .where("c IS NOT NULL").groupBy("c").count().collect()}
    for club, c in counts.items():
        if c >= 0.005 * n:
            assert club in got
        if c < 0.004 * n:
            assert club not in got
    for club, est in got.items():
        assert abs(est - counts[club]) <= 0.0005 * n


def test_quarantine_splits_every_game_once(spark, odd, tmp_dir):
    games = load_games(spark, odd)
    clean, quarantined = quality.split_games(spark, games, quality.load_clubs(spark, odd),
                                             quality.load_competitions(spark, odd), os.path.join(tmp_dir, "split"))
    assert clean.count() + quarantined.count() == games.count()
    assert clean.join(quarantined, "game_id").count() == 0
    assert set(r[0] for r in quarantined.select("reason").distinct().collect()) <= set(quality.QUARANTINE_REASONS)


def test_conformance_report_counts_each_kind_of_violation(spark):
    # Made-up raw rows: an over-long competition id, bad goal text, an invalid date.
    games = spark.createDataFrame([
        (1, "C" * 51, 2020, "2020-01-01", 1, 2, "2.5", "1"),
        (2, "A", 2020, "2020-02-30", 1, 2, "x", "3000000000"),
        (3, "A", 2020, "2020-03-01", 1, None, None, "NA"),
    ], "game_id long, competition_id string, season int, date string, home_club_id long, away_club_id long, "
       "home_club_goals string, away_club_goals string")
    clubs = spark.createDataFrame([(1, "a", None, 5)], "club_id long, name string, total_market_value string, squad_size int")
    players = spark.createDataFrame([(1, "p", None, None)], "player_id long, name string, country_of_birth string, "
                                    "country_of_citizenship string")
    comps = spark.createDataFrame([("A", "x", None)], "competition_id string, name string, country_name string")
    report = {(r["star"], r["table_name"], r["column_name"]): r["violations"] for r in quality.schema_conform_report(
        {"games": games, "clubs": clubs, "players": players, "competitions": comps}).collect()}
    assert report[("natural", "fact_matches", "competition_id")] == 1
    assert report[("natural", "dim_competitions", "competition_id")] == 1
    assert report[("surrogate", "fact_match", "home_goals")] == 2
    assert report[("surrogate", "fact_match", "away_goals")] == 1
    assert report[("natural", "fact_matches", "date")] == 1
    assert report[("surrogate", "dim_club", "club_name")] == 0
    assert len(report) == 44


def test_star_key_check_flags_repeated_games(spark, sf001):
    games = load_games(spark, sf001)
    twice = games.unionByName(games.limit(3))
    rows = {(r["star"], r["table_name"]): r for r in quality.star_key_check(
        twice, quality.load_clubs(spark, sf001), quality.load_competitions(spark, sf001),
        quality.load_players(spark, sf001)).collect()}
    assert rows[("surrogate", "fact_match")]["duplicate_keys"] == 3
    assert not rows[("natural", "fact_matches")]["passed"]
    assert rows[("surrogate", "dim_time")]["passed"]
