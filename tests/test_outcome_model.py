"""The outcome model learns planted strength and stays calibrated on the exports."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from starforge.functions import columns as C
from starforge.plans import outcome_model as M
from starforge.plans.surrogate_star import load_games
from starforge.sources import inputs


def planted_games(spark, seasons=range(2012, 2020), clubs=30, seed=7):
    # Made-up league: club strength is fixed, and the stronger side usually wins.
    rng = random.Random(seed)
    strength = {c: rng.uniform(-1.5, 1.5) for c in range(1, clubs + 1)}
    rows, gid = [], 0
    for season in seasons:
        for h in strength:
            for a in strength:
                if h == a:
                    continue
                gid += 1
                edge = strength[h] - strength[a] + 0.3
                p_home = 1 / (1 + math.exp(-2 * edge))
                u = rng.random()
                goals = (2, 0) if u < p_home * 0.85 else (1, 1) if u < p_home * 0.85 + 0.15 else (0, 2)
                rows.append((gid, "L1", season, f"{season}-10-01", h, a, str(goals[0]), str(goals[1])))
    schema = ("game_id long, competition_id string, season int, date string, home_club_id long, "
              "away_club_id long, home_club_goals string, away_club_goals string")
    return inputs.typed_games(spark.createDataFrame(rows, schema))


def _accuracy(pred, truth):
    joined = pred.join(truth, "game_id")
    return joined.agg(F.avg((F.col("predicted_result") == F.col("actual")).cast("double"))).first()[0]


def test_model_learns_planted_strength_on_held_out_seasons(spark):
    games = planted_games(spark)
    model = M.train(games.where(F.col("season") <= 2016))
    test = games.where(F.col("season") >= 2017)
    truth = test.select("game_id", C.match_result("home_club_goals", "away_club_goals").alias("actual"))
    acc = _accuracy(M.predict(model, games, test), truth)
    base = truth.agg(F.avg((F.col("actual") == "Home Win").cast("double"))).first()[0]
    assert acc > base + 0.1, (acc, base)


def test_predictions_cover_every_unscored_game_with_valid_probabilities(spark, sf001):
    games = load_games(spark, sf001)
    out = M.match_outcome_model(games)
    unscored = games.where(F.col("home_club_goals").isNull() | F.col("away_club_goals").isNull())
    assert out.count() == unscored.count()
    bad = out.where(
        (F.abs(F.col("p_home_win") + F.col("p_draw") + F.col("p_away_win") - 1) > 1e-6)
        | ~F.col("predicted_result").isin(*M.LABELS)
    ).count()
    assert bad == 0


def test_held_out_log_loss_is_no_worse_than_the_class_prior(spark, sf01):
    games = load_games(spark, sf01)
    train_rows = games.where(F.col("season") <= 2021)
    model = M.train(train_rows)
    test = games.where((F.col("season") >= 2022) & C.scored("home_club_goals", "away_club_goals"))
    actual = C.match_result("home_club_goals", "away_club_goals")
    truth = test.select("game_id", actual.alias("actual"))
    prior = {r[0]: r[1] for r in train_rows.where(C.scored("home_club_goals", "away_club_goals"))
             .groupBy(actual).count().collect()}
    total = sum(prior.values())
    pred = M.predict(model, games, test).join(truth, "game_id")
    p = (F.when(F.col("actual") == "Home Win", F.col("p_home_win"))
         .when(F.col("actual") == "Draw", F.col("p_draw")).otherwise(F.col("p_away_win")))
    q = (F.when(F.col("actual") == "Home Win", prior["Home Win"] / total)
         .when(F.col("actual") == "Draw", prior["Draw"] / total).otherwise(prior["Away Win"] / total))
    model_loss, prior_loss = pred.agg(F.avg(-F.log(p)), F.avg(-F.log(q))).first()
    assert model_loss <= prior_loss + 0.005
