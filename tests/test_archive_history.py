"""Typed tables, the star and the histories of all exports, on small archives made up for the test."""

from __future__ import annotations

import datetime
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from starforge.operators import sinks
from starforge.plans import archive_history

GAMES = "game_id,competition_id,season,date,home_club_id,away_club_id,home_club_goals,away_club_goals\n"
CLUBS = "club_id,name,total_market_value,squad_size\n"
COMPETITIONS = "competition_id,name,country_name\n"


def exports(spark, *members):
    """Archives received a day apart, in the order given, as a table that lists the latest first."""
    rows = []
    for day, files in enumerate(members, 1):
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for name, text in files.items():
                archive.writestr(name, text)
        rows.append((f"/exports/{day}.zip", datetime.datetime(2024, 1, day), bytearray(content.getvalue())))
    return spark.createDataFrame(rows[::-1], "path string, modification_time timestamp, content binary")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_one_type_fits_the_values_of_all_exports(spark):
    archives = exports(
        spark,
        {"a.csv": "n,whole,flag,text,late\n1,9223372036854775807,True,2024-01-01,\n-2,5,false\n", "notes.txt": "x", "old/a.csv": "n\nx\n"},
        {"a.csv": "n,whole,flag,text,N\n2.5e3,9223372036854775808,NaN,7,x\n\n,,,,\n", "b c.csv": "only,names\n"},
        {"a.csv": "whole\n-3\n", "empty.csv": ""},
    )
    database = sinks.fresh_database(spark, "typed_staging")
    want = [("a.csv", "N", "string", 5, 4), ("a.csv", "flag", "boolean", 5, 3), ("a.csv", "late", "string", 5, 5),
            ("a.csv", "n", "double", 5, 2), ("a.csv", "text", "string", 5, 3), ("a.csv", "whole", "double", 5, 1),
            ("b c.csv", "names", "string", 0, 0), ("b c.csv", "only", "string", 0, 0)]
    for _ in range(2):  # a rerun adds no rows
        assert rows_of(archive_history.stage_typed(spark, archives, database)) == want
        table = spark.table(f"{database}.a")
        assert table.count() == 5 and dict(table.dtypes)["flag"] == "boolean" and "n_2" in table.columns
        assert spark.table(f"{database}.b_c").count() == 0
    only_whole = exports(spark, {"a.csv": "id\n9223372036854775807\n-5\nNA\n"}, {"a.csv": "id\n007\n"})
    assert rows_of(archive_history.stage_typed(spark, only_whole, database)) == [("a.csv", "id", "bigint", 4, 1)]


def test_a_row_longer_than_its_header_fails(spark):
    with pytest.raises(Exception, match="3 fields under a header of 2"):
        archive_history.stage_typed(spark, exports(spark, {"a.csv": "x,y\n1,2,3\n"}), sinks.fresh_database(spark, "typed_staging"))


def test_the_star_has_the_newest_version_of_every_row(spark):
    archives = exports(
        spark,
        {"games.csv": GAMES + "1,A,2020,2020-05-01,10,11,1.0,0.0\n2,A,2020,2020-05-02,10,11,1,1\n", "clubs.csv": CLUBS + "10,Old,,\n12,Gone,,\n"},
        {"games.csv": GAMES + "3,B,2019,2019-05-01,11,10,NA,\n1,A,2020,2020-05-01,10,11,,\n", "competitions.csv": COMPETITIONS + "A,Cup,NA\n"},
        {"clubs.csv": CLUBS + "10, New ,,\n"},
    )
    database = sinks.fresh_database(spark, "star")
    for _ in range(2):
        got = archive_history.history_star(spark, archives, database)
        assert rows_of(got) == [(1, None, None, 10, 11, "A", 2, 2, "/exports/2.zip"), (2, 1, 1, 10, 11, "A", 3, 2, "/exports/1.zip"),
                                (3, None, None, 11, 10, "B", 1, 1, "/exports/2.zip")]
        assert rows_of(spark.table(f"{database}.dim_club")) == [(10, "New"), (12, "Gone")]
        assert rows_of(spark.table(f"{database}.dim_competition")) == [("A", "Cup", None)]


@pytest.mark.parametrize("bad", ["5,A,,\n5,A,,\n", ",A,,\n"])
def test_repeated_or_missing_ids_in_one_export_fail_and_change_nothing(spark, bad):
    database = sinks.fresh_database(spark, "star")
    good = {"games.csv": GAMES + "1,A,2020,2020-05-01,10,11,1,0\n", "clubs.csv": CLUBS + "5,A,,\n"}
    archive_history.history_star(spark, exports(spark, good), database)
    for run in (archive_history.history_star, archive_history.dimension_history):
        with pytest.raises(Exception, match="clubs"):
            run(spark, exports(spark, good, {"clubs.csv": CLUBS + bad}), database)
    assert rows_of(spark.table(f"{database}.dim_club")) == [(5, "A")]


def test_a_return_to_an_old_value_is_a_new_version(spark):
    names = ["One", " One", "Two", None, "One", "", "one"]  # the fourth export doesn't list the club
    files = [{"clubs.csv": CLUBS + (f"9007199254740993,{n},,\n" if n is not None else "1,x,,\n"),
              "competitions.csv": COMPETITIONS + f"C,Cup,{'NA' if i % 2 else ''}\n"} for i, n in enumerate(names)]
    database = sinks.fresh_database(spark, "dimensions")
    begin = [datetime.datetime(2024, 1, d) for d in (1, 3, 5, 6, 7)]
    want = [(n + 1, name, begin[n], begin[n + 1] if n < 4 else None, n == 4) for n, name in enumerate(["One", "Two", "One", None, "one"])]
    for _ in range(2):  # a rerun adds no version
        got = archive_history.dimension_history(spark, exports(spark, *files), database).where(F.col("member_id").isin("9007199254740993", "C"))
        assert rows_of(got.where("dimension = 'club'").select("version", "name", "valid_from", "valid_to", "is_current")) == want
        assert rows_of(got.where("dimension = 'competition'")) == [("competition", "C", 1, "Cup", None, begin[0], None, True)]
