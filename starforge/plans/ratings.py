"""How clubs stand by their results: their form before every match, and their influence over all seasons."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import columns as C
from starforge.plans.pipelines import written_once
from starforge.session import temporary_work_dir
from starforge.sources import inputs
from starforge.sources.tables import read_table

#: Matches that make up a club's form.
FORM = 5
#: Share of a club's influence that it passes on.
PASSED = 0.85
#: No club's influence may change by more than this share in the last round; it is then within 0.1 % of its limit.
SETTLED, MOST_ROUNDS = 5e-5, 200


# ---- recent form ---------------------------------------------------------------

def club_entries(games: DataFrame) -> DataFrame:
    """(club_id, month, date, game_id, side, points) for each club of each game; points are null if it isn't in the club's record."""
    counted = C.scored("home_club_goals", "away_club_goals") & ~F.col("home_club_id").eqNullSafe(F.col("away_club_id"))

    def entry(side: str, other: str):
        own, against = F.col(f"{side}_club_goals"), F.col(f"{other}_club_goals")
        points = F.when(counted, F.when(own > against, 3).when(own == against, 1).otherwise(0))
        return F.struct(F.col(f"{side}_club_id").alias("club_id"), F.lit(side).alias("side"), points.alias("points"))

    entries = games.select("game_id", "date", F.explode(F.array(entry("home", "away"), entry("away", "home"))).alias("e"))
    return entries.select("e.*", "game_id", "date", F.trunc("date", "month").alias("month")).where("club_id IS NOT NULL")


def form_before(entries: DataFrame) -> DataFrame:
    """The entries with ``form_matches`` and ``form_points`` of the last matches before each.

    A club's matches are looked at month by month. What a month needs of the time before it is the last few
    results, and of these there are no more than the months before it, so no club's history meets in one task.
    """
    order = Window.partitionBy("club_id", "month").orderBy("date", "game_id", "side")
    placed = entries.withColumn("nth", F.count("points").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    latest = Window.partitionBy("club_id", "month").orderBy("nth").rangeBetween(-FORM, -1)
    placed = placed.withColumn("here", F.coalesce(F.sum("points").over(latest), F.lit(0)))

    from_end = Window.partitionBy("club_id", "month").orderBy(F.desc("date"), F.desc("game_id"))
    ends = entries.where("points IS NOT NULL").withColumn("back", F.row_number().over(from_end)).where(F.col("back") <= FORM)
    ends = ends.groupBy("club_id", "month").agg(F.sort_array(F.collect_list(F.struct("back", "points"))).alias("ends"))
    months = entries.select("club_id", "month").distinct().join(ends, ["club_id", "month"], "left")
    with_results = Window.partitionBy("club_id", F.col("ends").isNull()).orderBy(F.desc("month")).rowsBetween(0, FORM - 1)
    recent = F.slice(F.flatten(F.collect_list("ends.points").over(with_results)), 1, FORM)  # latest first
    before = Window.partitionBy("club_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("recent", F.when(F.col("ends").isNotNull(), recent)).select(
        "club_id", "month", F.coalesce(F.last("recent", ignorenulls=True).over(before), F.array().cast("array<int>")).alias("earlier"))

    missing = F.greatest(F.lit(0), FORM - F.col("nth"))
    earlier = F.aggregate(F.slice("earlier", F.lit(1), missing.cast("int")), F.lit(0), lambda total, points: total + points)
    return placed.join(months, ["club_id", "month"]).select(
        "game_id", "side", F.least(F.lit(FORM), F.col("nth") + F.size("earlier")).cast("int").alias("form_matches"),
        (F.col("here") + earlier).cast("int").alias("form_points"))


def club_recent_form(games: DataFrame) -> DataFrame:
    """For every typed game, how many of the last five matches of both clubs there are, and their points."""
    found = form_before(club_entries(games)).groupBy("game_id").agg(*[
        F.max(F.when(F.col("side") == side, F.col(f"form_{what}"))).alias(f"{side}_form_{what}")
        for side in ("home", "away") for what in ("matches", "points")])
    return games.select("game_id", "home_club_id", "away_club_id").join(found, "game_id", "left")


# ---- influence -----------------------------------------------------------------

def club_influence(spark: SparkSession, games: DataFrame, folder: str) -> DataFrame:
    """(club_id, wins, losses, influence) from typed games; the rounds' tables go to ``folder``.

    Each round passes influence along the defeats, from loser to winner, until it settles.
    """
    games = games.where(C.scored("home_club_goals", "away_club_goals") & (F.col("home_club_id") != F.col("away_club_id")))
    won = F.col("home_club_goals") > F.col("away_club_goals")
    lost = F.col("home_club_goals") < F.col("away_club_goals")
    sides = [F.struct(F.col(f"{own}_club_id").alias("club_id"), w.cast("long").alias("wins"), d.cast("long").alias("losses"))
             for own, w, d in (("home", won, lost), ("away", lost, won))]
    clubs, = written_once(spark, os.path.join(folder, "clubs"), games.select(F.explode(F.array(*sides)).alias("s")).groupBy("s.club_id").agg(
        F.sum("s.wins").alias("wins"), F.sum("s.losses").alias("losses")))
    n = clubs.count()
    defeats = games.where(won | lost).select(F.when(won, F.col("away_club_id")).otherwise(F.col("home_club_id")).alias("loser"),
                                             F.when(won, F.col("home_club_id")).otherwise(F.col("away_club_id")).alias("winner"))
    defeats = defeats.groupBy("loser", "winner").agg(F.count("*").alias("times"))
    shares, = written_once(spark, os.path.join(folder, "defeats"), defeats.join(clubs, defeats["loser"] == clubs["club_id"]).select(
        "loser", "winner", (F.col("times") / F.col("losses")).alias("share")))
    now = clubs.withColumn("influence", F.lit(1.0 / max(1, n)))
    for round_ in range(MOST_ROUNDS):
        unbeaten = now.where("losses = 0").agg(F.sum("influence")).first()[0] or 0.0
        passed = now.join(shares, now["club_id"] == shares["loser"]).groupBy("winner").agg(
            F.sum(F.col("influence") * F.col("share")).alias("got"))
        got = F.coalesce("got", F.lit(0.0)) + unbeaten / max(1, n)
        after = now.join(passed, now["club_id"] == passed["winner"], "left").select(
            "club_id", "wins", "losses", ((1 - PASSED) / max(1, n) + PASSED * got).alias("influence"), F.col("influence").alias("before"))
        after, = written_once(spark, os.path.join(folder, f"round-{round_}"), after)
        change = after.agg(F.max(F.abs(F.col("influence") / F.col("before") - 1))).first()[0]
        now = after.drop("before")
        if change is None or change < SETTLED:
            return now
    raise ArithmeticError(f"influence still changes by a share of {change} after {MOST_ROUNDS} rounds")


# ---- jobs over a folder of raw exports -------------------------------------

def club_recent_form_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return club_recent_form(inputs.typed_games(read_table(spark, base_dir, "games")))


def club_influence_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    with temporary_work_dir(spark, "influence") as folder:
        found = club_influence(spark, inputs.typed_games(read_table(spark, base_dir, "league_games")), folder)
        return written_once(spark, folder + "-result", found)[0]
