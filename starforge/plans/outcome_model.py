"""Predict Home Win, Draw or Away Win for scheduled matches from past results.

Features come only from seasons before the match's season, so training
never sees the future of the match it learns from:

* each club's previous-season form: points and goal difference per game,
  share of wins, and matches played (over all competitions);
* each club's form over all earlier seasons;
* the competition's home-win and draw shares in earlier seasons.

All of them are grouped aggregates per (club, season) or (competition,
season), joined back to matches by key; none needs a per-club window over
matches, so a club with a huge share of games is not gathered in one task.
The model is Spark ML's multinomial logistic regression, trained on every
scored match and applied to every match without a score.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import columns as C
from starforge.plans.analytics import club_sides
from starforge.plans.surrogate_star import load_games

LABELS = ("Home Win", "Draw", "Away Win")


def club_form(games: DataFrame) -> DataFrame:
    """(club_id, season) -> form in the previous season and over all earlier seasons."""
    sides = club_sides(games)  # with fixtures, so that a season without results has its rows too
    scored = F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()
    points = F.when(F.col("goals_for") > F.col("goals_against"), 3).when(
        F.col("goals_for") == F.col("goals_against"), 1).otherwise(0)
    per_season = sides.groupBy("club_id", "season").agg(
        F.count_if(scored).alias("n"), F.sum(F.when(scored, points)).alias("pts"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("gd"),
        F.sum((F.col("goals_for") > F.col("goals_against")).cast("int")).alias("wins"),
    )
    # One row per club and season: the windows below see a few dozen rows per club.
    earlier = Window.partitionBy("club_id").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    out = per_season.select(
        "club_id", (F.col("season") + 1).alias("season"),
        F.try_divide(F.col("pts"), F.col("n")).alias("prev_ppg"), F.try_divide(F.col("gd"), F.col("n")).alias("prev_gdpg"),
        F.try_divide(F.col("wins"), F.col("n")).alias("prev_win_share"), F.col("n").cast("double").alias("prev_played"),
    )
    hist = per_season.select(
        "club_id", "season",
        F.try_divide(F.sum("pts").over(earlier), F.sum("n").over(earlier)).alias("hist_ppg"),
        F.try_divide(F.sum("gd").over(earlier), F.sum("n").over(earlier)).alias("hist_gdpg"),
        F.try_divide(F.sum("wins").over(earlier), F.sum("n").over(earlier)).alias("hist_win_share"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("double").alias("hist_played"),
    )
    return out.join(hist, ["club_id", "season"], "full")


def competition_form(games: DataFrame) -> DataFrame:
    """(competition_id, season) -> home-win and draw shares over all earlier seasons."""
    s = games.where(C.scored("home_club_goals", "away_club_goals"))
    per = s.groupBy("competition_id", "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("home_club_goals") > F.col("away_club_goals")).cast("int")).alias("hw"),
        F.sum((F.col("home_club_goals") == F.col("away_club_goals")).cast("int")).alias("dr"),
    )
    earlier = Window.partitionBy("competition_id").orderBy("season").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "competition_id", (F.col("season") + 1).alias("season"),
        (F.sum("hw").over(earlier) / F.sum("n").over(earlier)).alias("comp_home_share"),
        (F.sum("dr").over(earlier) / F.sum("n").over(earlier)).alias("comp_draw_share"),
    )


def features(games: DataFrame) -> tuple[DataFrame, list[str]]:
    """Matches with their feature columns (missing history filled with neutral values)."""
    form = club_form(games)
    names = [c for c in form.columns if c not in ("club_id", "season")]
    home = form.select("club_id", "season", *[F.col(c).alias(f"home_{c}") for c in names])
    away = form.select("club_id", "season", *[F.col(c).alias(f"away_{c}") for c in names])
    out = (
        games.join(home.withColumnRenamed("club_id", "home_club_id"), ["home_club_id", "season"], "left")
        .join(away.withColumnRenamed("club_id", "away_club_id"), ["away_club_id", "season"], "left")
        .join(competition_form(games), ["competition_id", "season"], "left")
    )
    cols = [f"home_{c}" for c in names] + [f"away_{c}" for c in names] + ["comp_home_share", "comp_draw_share"]
    neutral = {c: 0.0 for c in cols}
    neutral.update({c: 1.35 for c in cols if c.endswith("ppg")})
    neutral.update({"comp_home_share": 0.45, "comp_draw_share": 0.25})
    out = out.fillna(neutral)
    diffs = [(F.col(f"home_{c}") - F.col(f"away_{c}")).alias(f"diff_{c}") for c in names]
    out = out.select("*", *diffs)
    return out, cols + [f"diff_{c}" for c in names]


def _label(games: DataFrame) -> DataFrame:
    result = C.match_result("home_club_goals", "away_club_goals")
    return games.withColumn("label", F.when(result == LABELS[0], 0.0).when(result == LABELS[1], 1.0).otherwise(2.0))


def _fit(scored: DataFrame, cols: list[str], max_iter: int, reg: float) -> PipelineModel:
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg, tol=1e-5, labelCol="label"),
    ])
    return pipeline.fit(_label(scored))


def train(games: DataFrame, max_iter: int = 30, reg: float = 0.01) -> PipelineModel:
    """Fit the outcome model on every scored match of ``games``."""
    data, cols = features(games)
    return _fit(data.where(C.scored("home_club_goals", "away_club_goals")), cols, max_iter, reg)


def _predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    probs = vector_to_array("probability")
    return model.transform(rows).select(
        "game_id", "date", "competition_id", "home_club_id", "away_club_id",
        F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.col("prediction").cast("int") + 1).alias("predicted_result"),
        probs[0].alias("p_home_win"), probs[1].alias("p_draw"), probs[2].alias("p_away_win"),
    )


def predict(model: PipelineModel, games: DataFrame, rows: DataFrame) -> DataFrame:
    """Predicted label and class probabilities for ``rows`` (games rows), using history from ``games``."""
    data, _ = features(games)
    return _predictions(model, data.join(rows.select("game_id"), "game_id", "left_semi"))


def match_outcome_model(games: DataFrame, max_iter: int = 30, reg: float = 0.01) -> DataFrame:
    """Train on scored matches and predict every match that has no score yet.

    The feature table is built once and kept (memory, spilling to disk) for
    the optimiser's passes and the predictions.
    """
    data, cols = features(games)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    model = _fit(data.where(C.scored("home_club_goals", "away_club_goals")), cols, max_iter, reg)
    scheduled = data.where(F.col("home_club_goals").isNull() | F.col("away_club_goals").isNull())
    return _predictions(model, scheduled)


def match_outcome_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_outcome_model(load_games(spark, base_dir))
