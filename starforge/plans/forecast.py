"""How the running season may end: every competition's open fixtures played out many times.

Goals of both sides are independent Poisson numbers whose means come from the clubs' fitted
strengths. Expected points are exact. The chance of finishing first is the share of ``SEASONS``
simulated seasons that a club wins, which is within 0.02 of the true chance.

Only clubs that can still catch the leader are simulated, in blocks of seasons, so a task holds
the contenders of one competition and their open fixtures.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import columns as C
from starforge.plans import strengths
from starforge.plans.pipelines import written_once
from starforge.session import ship_with_tasks, temporary_work_dir
from starforge.sources import inputs
from starforge.sources.tables import read_table

#: Simulated seasons, and how many of them a task plays at once.
SEASONS, BLOCK = 20_000, 1_000

ship_with_tasks(__name__)


def mean_points(own: pd.Series, other: pd.Series) -> pd.Series:
    """Points to expect from a match with these means of both sides' goals; null without them."""
    result = np.full(len(own), np.nan)
    for i, (a, b) in enumerate(zip(own, other)):
        if a == a and b == b:
            most = int(max(a, b) + 12 * max(a, b) ** 0.5 + 20)
            goals = np.arange(1, most)
            mine, theirs = (np.exp(np.append(0, np.cumsum(np.log(mean / goals))) - mean) for mean in (a, b))
            result[i] = 3 * (mine[1:] * np.cumsum(theirs)[:-1]).sum() + (mine * theirs).sum()
    return pd.Series(result)


def simulated_winners(key: tuple, clubs: pd.DataFrame, fixtures: pd.DataFrame) -> pd.DataFrame:
    """How many of a block's seasons each contender of a competition wins."""
    competition, block = key
    clubs = clubs.sort_values("club_id")  # the first of equals wins
    place = {club: i for i, club in enumerate(clubs["club_id"])}
    points, difference, goals = (np.repeat(clubs[[c]].to_numpy(np.int64), BLOCK, 1) for c in ("points", "difference", "goals"))
    rng = np.random.default_rng([int(block), zlib.crc32(str(competition).encode())])
    for match in fixtures.sort_values("game_id").itertuples():
        home, away = rng.poisson(match.home_mean, BLOCK), rng.poisson(match.away_mean, BLOCK)
        for club, own, other in ((match.home_club_id, home, away), (match.away_club_id, away, home)):
            if club in place:
                points[place[club]] += 3 * (own > other) + (own == other)
                difference[place[club]] += own - other
                goals[place[club]] += own
    first = ((points << 42) + (difference << 21) + goals).argmax(0)
    return pd.DataFrame({"competition_id": competition, "club_id": clubs["club_id"], "won": np.bincount(first, minlength=len(clubs))})


def forecast(matches: DataFrame) -> DataFrame:
    """Final tables of all competitions from their matches.

    ``matches`` holds game_id, competition_id, both club ids and goals, and the means of both sides'
    goals (``home_mean``, ``away_mean``), which count where a score is missing. The result has
    (competition_id, club_id, points, open_matches, expected_points, first_probability).
    """
    expected = F.pandas_udf(mean_points, "double")
    is_open = ~C.scored("home_club_goals", "away_club_goals")
    matches = matches.withColumns({"open": is_open.cast("long"), "home_mean": F.when(is_open, F.col("home_mean")),
                                   "away_mean": F.when(is_open, F.col("away_mean"))})
    matches = matches.withColumns({"home_expected": expected("home_mean", "away_mean"), "away_expected": expected("away_mean", "home_mean")})

    def side(own: str, other: str):
        goals, against = F.col(f"{own}_club_goals"), F.col(f"{other}_club_goals")
        counts = F.when(F.col("open") == 0, F.when(goals > against, 3).when(goals == against, 1).otherwise(0)).otherwise(0)
        scored = F.when(F.col("open") == 0, goals).otherwise(0)
        conceded = F.when(F.col("open") == 0, against).otherwise(0)
        return F.struct(F.col(f"{own}_club_id").alias("club_id"), counts.alias("points"), (scored - conceded).alias("difference"),
                        scored.alias("goals"), F.coalesce(f"{own}_expected", F.lit(0.0)).alias("expected"))

    sides = matches.select("competition_id", "open", F.explode(F.array(side("home", "away"), side("away", "home"))).alias("s"))
    table = sides.select("competition_id", "open", "s.*").groupBy("competition_id", "club_id").agg(
        *[F.sum(c).alias(c) for c in ("points", "difference", "goals", "open", "expected")])
    leaders = table.groupBy(F.col("competition_id").alias("led")).agg(F.max("points").alias("most"))
    contenders = table.join(leaders, F.col("competition_id").eqNullSafe(F.col("led"))).where(
        F.col("points") + 3 * F.col("open") >= F.col("most")).select("competition_id", "club_id", "points", "difference", "goals")

    chasing = contenders.select(F.col("competition_id").alias("c"), F.col("club_id").alias("contender"))
    fixtures = matches.where("open = 1").join(chasing, F.col("competition_id").eqNullSafe(F.col("c")) & (
        F.col("contender").isin(F.col("home_club_id"), F.col("away_club_id"))), "left_semi").select(
        "competition_id", "game_id", "home_club_id", "away_club_id", "home_mean", "away_mean")
    blocks = F.explode(F.sequence(F.lit(0), F.lit(SEASONS // BLOCK - 1))).alias("block")
    grouped = [df.toDF(*df.columns).select("*", blocks).groupBy("competition_id", "block") for df in (contenders, fixtures)]
    won = grouped[0].cogroup(grouped[1]).applyInPandas(simulated_winners, "competition_id string, club_id long, won long")
    won = won.groupBy(F.col("competition_id").alias("c"), F.col("club_id").alias("winner")).agg(F.sum("won").alias("won"))
    return table.join(won, F.col("competition_id").eqNullSafe(F.col("c")) & (F.col("club_id") == F.col("winner")), "left").select(
        "competition_id", "club_id", "points", F.col("open").alias("open_matches"), (F.col("points") + F.col("expected")).alias("expected_points"),
        (F.coalesce("won", F.lit(0)) / SEASONS).alias("first_probability"))


def expected_goals(matches: DataFrame, fitted: DataFrame) -> DataFrame:
    """Matches of one season with ``home_mean`` and ``away_mean`` by its fitted strengths; unknown clubs are average."""
    season = fitted.where("club_id IS NULL").first()  # a row per season
    clubs = fitted.where("club_id IS NOT NULL")
    for side in ("home", "away"):
        own = clubs.select(F.col("club_id").alias(f"{side}_club_id"), F.col("x_1").alias(f"{side}_attack"), F.col("x_2").alias(f"{side}_defence"))
        matches = matches.join(own, f"{side}_club_id", "left")
    matches = matches.fillna(0.0, ["home_attack", "home_defence", "away_attack", "away_defence"])
    return matches.withColumns({
        "home_mean": F.exp(F.lit(season["x_1"] + season["x_2"]) + F.col("home_attack") - F.col("away_defence")),
        "away_mean": F.exp(F.lit(season["x_1"]) + F.col("away_attack") - F.col("home_defence")),
    })


def season_forecast(spark: SparkSession, games: DataFrame, folder: str) -> DataFrame:
    """The forecast of the last season that has a score; no rows without one. Intermediate tables go to ``folder``."""
    known = inputs.typed_games(games).where(F.col("home_club_id") != F.col("away_club_id"))
    season = known.where(C.scored("home_club_goals", "away_club_goals")).agg(F.max("season")).first()[0]
    matches = known.where(F.col("season") == F.lit(season))
    if season is None:
        return forecast(matches.withColumns({"home_mean": F.lit(1.0), "away_mean": F.lit(1.0)}))
    sides, = written_once(spark, f"{folder}/sides", strengths.scored_sides(games.where(F.col("season") == season)))
    return forecast(expected_goals(matches, strengths.fit_strengths(spark, sides, folder)))


def season_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    with temporary_work_dir(spark, "forecast-fit") as folder:
        found = season_forecast(spark, read_table(spark, base_dir, "league_games"), folder)
        return written_once(spark, folder + "-result", found)[0]
