"""Plan shape and properties: broadcasts where promised, no Python in the SQL paths,
no dependence on input partitioning, and identical reruns."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starforge.operators.keys import dense_keys
from starforge.plans import analytics, natural_star, quality, steps, surrogate_star
from starforge.plans.surrogate_star import load_games
from starforge.sources import inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_fact_is_built_with_broadcast_lookups_and_no_shuffle_of_fact_rows(spark, sf01):
    plan = plan_text(surrogate_star.fact_match_job(spark, sf01))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_sql_paths_run_no_python(spark, sf01):
    jobs = [surrogate_star.fact_match_job, natural_star.fact_matches_job, analytics.club_season_table_job,
            analytics.club_head_to_head_job, analytics.top_scoring_clubs_per_season_job, quality.goal_text_profile_job,
            steps.strip_whitespace_job, analytics.club_unbeaten_runs_job, analytics.dense_club_keys_job]
    for job in jobs:
        plan = plan_text(job(spark, sf01))
        for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "FlatMapGroupsInPandas"):
            assert marker not in plan, (job.__name__, marker)


def test_top_k_is_cut_before_the_shuffle(spark, sf01):
    plan = plan_text(analytics.top_scoring_clubs_per_season_job(spark, sf01))
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_input_partitioning(spark, sf01):
    games = load_games(spark, sf01)
    shuffled = games.repartition(13, F.rand(5))
    one = games.coalesce(1)
    for build in (lambda g: surrogate_star.fact_match(g, surrogate_star.season_keys(g), surrogate_star.date_keys(g)),
                  analytics.club_season_table, analytics.club_unbeaten_runs):
        assert bag(build(shuffled)) == bag(build(one))


def test_dense_keys_equal_a_global_numbering_for_any_bucket_size(spark, sf01):
    games = spark.read.parquet(f"{sf01}/games.parquet")
    ids = games.select(F.col("home_club_id").alias("k")).unionByName(games.select(F.col("away_club_id").alias("k")))
    want = {r["k"]: i + 1 for i, r in enumerate(ids.where("k IS NOT NULL").distinct().orderBy("k").collect())}
    for rows_per_bucket in (7, 100, 10_000):
        got = {r["k"]: r["id"] for r in dense_keys(ids.repartition(5), "k", "id", rows_per_bucket=rows_per_bucket).collect()}
        assert got == want


def test_dense_keys_keep_order_beyond_double_precision(spark):
    # Made-up ids around 2^53, where neighbouring longs share one double.
    base = 2 ** 53
    ids = spark.createDataFrame([(base + i,) for i in (5, 0, 3, 1, 4, 2, -1)], "k long")
    got = [r["k"] for r in dense_keys(ids, "k", "id", rows_per_bucket=2).orderBy("id").collect()]
    assert got == sorted(base + i for i in (5, 0, 3, 1, 4, 2, -1))


def test_a_second_build_gives_identical_tables(spark, sf01):
    games = load_games(spark, sf01)
    first = surrogate_star.build(games, surrogate_star.load_clubs(spark, sf01), surrogate_star.load_competitions(spark, sf01))
    second = surrogate_star.build(games, surrogate_star.load_clubs(spark, sf01), surrogate_star.load_competitions(spark, sf01))
    for name in first:
        assert bag(first[name]) == bag(second[name])


def test_every_fact_key_resolves_and_ids_are_dense(spark, sf01):
    games = load_games(spark, sf01)
    t = surrogate_star.build(games, surrogate_star.load_clubs(spark, sf01), surrogate_star.load_competitions(spark, sf01))
    assert t["fact_match"].count() == games.count()
    assert t["fact_match"].join(t["dim_time"], "date_id", "left_anti").count() == 0
    assert t["fact_match"].join(t["dim_season"], "season_id", "left_anti").count() == 0
    ids = sorted(r[0] for r in t["dim_time"].select("date_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_grouped_reports_combine_map_side(spark, sf01):
    for job in (analytics.club_season_table_job, analytics.club_head_to_head_job,
                analytics.competition_goal_stats_job, quality.primary_key_check_job):
        plan = plan_text(job(spark, sf01))
        assert "partial_" in plan, job.__name__


def test_reports_stay_exact_when_one_club_holds_a_third_of_the_games(spark):
    # Made-up games: club 1 plays in every third game; the rest spread over 50 clubs.
    rows = []
    for i in range(3000):
        home = 1 if i % 3 == 0 else 2 + i % 50
        away = 2 + (i * 7) % 50 if home == 1 else 2 + (i * 11 + 1) % 50
        if away == home:
            away = 2 + (away - 1) % 50
        rows.append((i, "L1", 2020, f"2020-{1 + i % 12:02d}-{1 + i % 28:02d}", home, away, str(i % 4), str(i % 3)))
    games = spark.createDataFrame(rows, "game_id long, competition_id string, season int, date string, "
                                        "home_club_id long, away_club_id long, home_club_goals string, "
                                        "away_club_goals string")
    typed = inputs.typed_games(games)
    table = {r["club_id"]: r for r in analytics.club_season_table(typed).collect()}
    assert table[1]["played"] == 1000
    assert sum(r["played"] for r in table.values()) == 2 * 3000
    runs_ = {r["club_id"]: r["matches"] for r in analytics.club_unbeaten_runs(typed).collect()}
    assert runs_[1] == 1000
