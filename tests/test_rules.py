"""Edge cases of the conversion and loading rules, one input change at a time.

All rows are made up for the tests.
"""

from __future__ import annotations

import io
import os
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtures import GAMES_CSV
from starforge.functions.columns import MISSING_TOKENS, UNICODE_WHITESPACE
from starforge.operators import sinks
from starforge.operators.contracts import ContractViolation
from starforge.plans import changefeed, ingest, natural_star, surrogate_star
from starforge.sources import inputs
from starforge.sources.inputs import MissingColumnError
from starforge.sources.tables import read_csv

HEADER = "game_id,competition_id,season,date,home_club_id,away_club_id,home_club_goals,away_club_goals\n"


def games_from(spark, tmp_dir, text):
    path = os.path.join(tmp_dir, "games.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return inputs.typed_games(read_csv(spark, path))


def test_every_missing_token_is_null(spark, tmp_dir):
    lines = ["player_id,name,country_of_birth,country_of_citizenship"]
    lines += [f'{i},P{i},"{t}",X' for i, t in enumerate(MISSING_TOKENS)]
    lines += ["100,Q,NAN,X", "101,R, NA,X"]
    path = os.path.join(tmp_dir, "players.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    rows = {r["player_id"]: r["country_of_birth"] for r in inputs.typed_players(read_csv(spark, path)).collect()}
    assert all(rows[i] is None for i in range(len(MISSING_TOKENS)))
    assert rows[100] == "NAN" and rows[101] == " NA"


def test_columns_by_name_quoted_newline_and_short_row(spark, tmp_dir):
    text = ("away_club_goals,game_id,competition_id,date,season,home_club_id,away_club_id,home_club_goals,notes\n"
            '1,1,GB1,2021-01-02,2020,1,2,2,"two\nlines"\n'
            "0,2,GB1,2021-01-03,2020,1,2\n")
    rows = sorted(games_from(spark, tmp_dir, text).collect())
    assert len(rows) == 2
    assert tuple(rows[0]) == (1, "GB1", 2020, rows[0]["date"], 1, 2, 2, 1)
    assert rows[1]["home_club_goals"] is None and rows[1]["away_club_goals"] == 0


def test_missing_required_column_names_it(spark, tmp_dir):
    text = "game_id,competition_id,date,home_club_id,away_club_id,home_club_goals,away_club_goals\n1,A,2020-01-01,1,2,1,1\n"
    with pytest.raises(MissingColumnError, match="season"):
        games_from(spark, tmp_dir, text)


def test_seasons_sort_as_numbers_and_null_member_is_last(spark, tmp_dir):
    text = HEADER + "1,A,10,2020-01-01,1,2,1,1\n2,A,9,2020-01-02,1,2,1,1\n3,A,,2020-01-03,1,2,1,1\n4,A,9,,1,2,1,1\n"
    games = games_from(spark, tmp_dir, text)
    seasons = {r["season"]: r["season_id"] for r in surrogate_star.dim_season(surrogate_star.season_keys(games)).collect()}
    assert seasons == {"9": 1, "10": 2, None: 3}
    dates = surrogate_star.date_keys(games)
    fact = {r["match_id"]: (r["season_id"], r["date_id"]) for r in
            surrogate_star.fact_match(games, surrogate_star.season_keys(games), dates).collect()}
    assert fact[3][0] == 3 and fact[4][1] == 4
    with pytest.raises(ContractViolation):
        sinks.check_staged({"dim_time": (natural_star.dim_time(games), natural_star.DIM_TIME)})


def test_an_earlier_date_shifts_every_date_id(spark, tmp_dir):
    base = games_from(spark, os.path.join(tmp_dir), GAMES_CSV)
    before = {r["match_date"]: r["date_id"] for r in surrogate_star.dim_time_job.__wrapped__(base).collect()} \
        if hasattr(surrogate_star.dim_time_job, "__wrapped__") else \
        {r["match_date"]: r["date_id"] for r in surrogate_star.dim_time(surrogate_star.date_keys(base)).collect()}
    os.makedirs(os.path.join(tmp_dir, "b"))
    more = games_from(spark, os.path.join(tmp_dir, "b"), GAMES_CSV + "107,GB1,2017,2018-01-01,1,2,1,1,\n")
    after = {r["match_date"]: r["date_id"] for r in surrogate_star.dim_time(surrogate_star.date_keys(more)).collect()}
    assert all(after[d] == i + 1 for d, i in before.items())
    assert min(after.values()) == 1


def test_two_times_on_one_day_are_one_date(spark, tmp_dir):
    text = HEADER + "1,A,2020,2020-01-01 10:00:00,1,2,1,1\n2,A,2020,2020-01-01T18:30,1,2,1,1\n"
    games = games_from(spark, tmp_dir, text)
    assert surrogate_star.dim_time(surrogate_star.date_keys(games)).count() == 1
    assert surrogate_star.fact_match(games, surrogate_star.season_keys(games),
                                     surrogate_star.date_keys(games)).count() == 2


@pytest.mark.parametrize("bad", ["2020-02-30", "01/02/2020", "2020"])
def test_invalid_date_fails(spark, tmp_dir, bad):
    games = games_from(spark, tmp_dir, HEADER + f"1,A,2020,{bad},1,2,1,1\n")
    with pytest.raises(Exception, match="invalid date"):
        games.collect()


def test_fractional_goals_fail_and_big_ids_keep_every_digit(spark, tmp_dir):
    with pytest.raises(Exception, match="invalid home_club_goals"):
        games_from(spark, tmp_dir, HEADER + "1,A,2020,2020-01-01,1,2,2.5,1\n").collect()
    os.makedirs(os.path.join(tmp_dir, "b"))
    row = games_from(spark, os.path.join(tmp_dir, "b"), HEADER + "1,A,2020,2020-01-01,9007199254740993,2,2,1\n").first()
    assert row["home_club_id"] == 9007199254740993


def test_names_strip_unicode_whitespace_only_in_the_surrogate_star(spark, tmp_dir):
    name = "\t Quay Side  　"
    clubs = spark.createDataFrame([(1, name, None, 20)], "club_id long, name string, total_market_value string, squad_size int")
    typed = inputs.typed_clubs(clubs)
    assert surrogate_star.dim_club(typed).first()["club_name"] == "Quay Side"
    assert natural_star.dim_clubs(typed).first()["name"] == name
    every = spark.createDataFrame([(2, UNICODE_WHITESPACE + "x y" + UNICODE_WHITESPACE, None, 1)], clubs.schema)
    assert surrogate_star.dim_club(inputs.typed_clubs(every)).first()["club_name"] == "x y"


def test_nan_goals_give_a_draw(spark):
    games = spark.createDataFrame(
        [(1, "A", 2020, "2020-01-01", 1, 2, float("nan"), 1.0), (2, "A", 2020, "2020-01-01", 1, 2, 2.0, 1.0)],
        "game_id long, competition_id string, season int, date string, home_club_id long, away_club_id long, "
        "home_club_goals double, away_club_goals double",
    )
    rows = {r["game_id"]: (r["home_club_goals"], r["result"]) for r in natural_star.fact_matches(inputs.typed_games(games)).collect()}
    assert rows == {"1": (None, "Draw"), "2": (2, "Home Win")}


def test_zip_members_ingested_once_and_only_top_level_csv(spark, tmp_dir):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("games.csv", GAMES_CSV)
        z.writestr("sub/x.csv", "a\n1\n")
        z.writestr("Y.CSV", "a\n1\n")
        z.writestr("z.txt", "hello")
    archives = spark.createDataFrame(
        [("/landing/a.zip", None, len(buf.getvalue()), bytearray(buf.getvalue()))],
        "path string, modification_time timestamp, length long, content binary",
    )
    manifest_dir, stage_dir = os.path.join(tmp_dir, "manifest"), os.path.join(tmp_dir, "stage")
    first = ingest.ingest(spark, archives, manifest_dir, stage_dir, os.path.join(tmp_dir, "w1")).collect()
    assert [(r["member"], r["row_count"]) for r in first] == [("games.csv", 6)]
    second = ingest.ingest(spark, archives, manifest_dir, stage_dir, os.path.join(tmp_dir, "w2")).collect()
    assert second == []
    staged = ingest.staged_records(spark, stage_dir)
    assert staged.count() == 6 and staged.select("member").distinct().count() == 1


def test_restaging_an_archive_replaces_its_rows(spark, tmp_dir):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("clubs.csv", "club_id,name\n1,a\n2,b\n")
    archives = spark.createDataFrame([("/l/b.zip", bytearray(buf.getvalue()))], "path string, content binary")
    stage_dir = os.path.join(tmp_dir, "stage")
    ingest.stage_archives(spark, archives, stage_dir)
    ingest.stage_archives(spark, archives, stage_dir)
    assert ingest.staged_records(spark, stage_dir).count() == 2


def test_feed_latest_version_wins_regardless_of_arrival(spark):
    rows = [
        (1, "A", 2020, "2020-01-01", 1, 2, "1", "0", "upsert", "live", "2020-01-01 10:00:00", "2020-01-01 10:00:00"),
        (1, "A", 2020, "2020-01-01", 1, 2, "2", "0", "upsert", "official", "2020-01-01 12:00:00", "2020-01-03 00:00:00"),
        (1, "A", 2020, "2020-01-01", 1, 2, "1", "1", "upsert", "live", "2020-01-01 11:00:00", "2020-01-04 00:00:00"),
        (2, "A", 2020, "2020-01-01", 3, 4, "1", "0", "upsert", "live", "2020-01-01 10:00:00", "2020-01-01 10:00:00"),
        (2, "A", 2020, "2020-01-01", 3, 4, None, None, "delete", "manual", "2020-01-02 10:00:00", "2020-01-02 10:00:00"),
        (2, "A", 2020, "2020-01-01", 3, 4, None, None, "delete", "manual", "2020-01-02 10:00:00", "2020-01-02 10:00:00"),
    ]
    schema = ("game_id long, competition_id string, season int, date string, home_club_id long, away_club_id long, "
              "home_club_goals string, away_club_goals string, op string, source string, updated_at string, received_at string")
    feed = spark.createDataFrame(rows, schema).withColumn("updated_at", F.to_timestamp("updated_at")) \
        .withColumn("received_at", F.to_timestamp("received_at"))
    latest = changefeed.current_games(feed).collect()
    assert [(r["game_id"], r["home_club_goals"], r["away_club_goals"]) for r in latest] == [(1, 2, 0)]


def test_append_by_name_rejects_existing_keys_and_leaves_the_table(spark, sf001):
    db = sinks.fresh_database(spark, "rules_e")
    spec = surrogate_star.FACT_MATCH
    table = sinks.qualified(db, spec.name)
    sinks.recreate_table(spark, table, spec)
    fact = surrogate_star.fact_match_job(spark, sf001)
    sinks.append_by_name(spark, fact.select(*reversed(fact.columns)), table, spec)
    before = spark.table(table).count()
    with pytest.raises(ContractViolation, match="repeated"):
        sinks.append_by_name(spark, fact.limit(5), table, spec)
    assert spark.table(table).count() == before == fact.count()


def test_merging_the_same_feed_twice_changes_nothing(spark, sf001):
    from starforge.sources.tables import read_table

    db = sinks.fresh_database(spark, "rules_f")
    games, updates = read_table(spark, sf001, "games"), read_table(spark, sf001, "game_updates")
    once = Counter(tuple(r) for r in changefeed.fact_matches_upsert(spark, db, games, updates).collect())
    table = sinks.qualified(db, natural_star.FACT_MATCHES.name)
    sinks.merge_by_key(spark, table, natural_star.FACT_MATCHES, changefeed.fact_changes(updates))
    assert Counter(tuple(r) for r in spark.table(table).collect()) == once
