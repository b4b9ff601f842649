"""Archive scans agree with an independent reading of the same zip members by pandas."""

from __future__ import annotations

import io
import os
import zipfile
from collections import Counter

import pandas as pd
import pytest

from starforge.functions.columns import MISSING_TOKENS
from starforge.plans import ingest
from starforge.sources import archives as A
from starforge.sources.tables import read_table


def pandas_member(content: bytes, name: str) -> pd.DataFrame:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        return pd.read_csv(io.BytesIO(z.read(name)), dtype=str, keep_default_na=False, na_values=[])


def text(v):
    return None if v in MISSING_TOKENS else v


def whole(v):
    v = text(v)
    if v is None:
        return None
    return int(v[:-2]) if v.endswith(".0") else int(v)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_games_members_equal_pandas(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    landing = read_table(spark, base, "landing_archives")
    got = Counter(tuple(r) for r in ingest.archive_games(landing).collect())
    want = Counter()
    for row in landing.select("path", "content").collect():
        with zipfile.ZipFile(io.BytesIO(row["content"])) as z:
            if "games.csv" not in z.namelist():
                continue
        df = pandas_member(row["content"], "games.csv")
        for r in df.itertuples(index=False):
            r = r._asdict()
            want[(row["path"], whole(r["game_id"]), text(r["competition_id"]), whole(r["season"]),
                  pd.Timestamp(r["date"][:10]).date() if text(r["date"]) else None,
                  whole(r["home_club_id"]), whole(r["away_club_id"]),
                  whole(r["home_club_goals"]), whole(r["away_club_goals"]))] += 1
    assert got == want


def test_member_listing_and_row_counts_equal_pandas(spark, sf01):
    landing = read_table(spark, sf01, "landing_archives")
    listed = {(r["path"], r["member"]): (r["is_input"], r["bytes"]) for r in A.members(landing).collect()}
    counts = Counter((r["path"], r["member"]) for r in A.records(landing).select("path", "member").collect())
    for row in landing.select("path", "content").collect():
        with zipfile.ZipFile(io.BytesIO(row["content"])) as z:
            for info in z.infolist():
                key = (row["path"], info.filename)
                top_csv = "/" not in info.filename and info.filename.endswith(".csv")
                assert listed[key] == (top_csv, info.file_size)
                if top_csv:
                    assert counts[key] == len(pandas_member(row["content"], info.filename))
                else:
                    assert key not in counts


def test_landing_folder_ingest_equals_table_ingest(spark, sf001, tmp_dir):
    from pyspark.sql import functions as F

    from starforge.streaming import archives as stream_archives

    landing = os.path.join(tmp_dir, "landing", "exports")
    os.makedirs(landing)
    table = read_table(spark, sf001, "landing_archives")
    for row in table.select("path", "content").collect():
        with open(os.path.join(landing, os.path.basename(row["path"])), "wb") as f:
            f.write(row["content"])
    folder = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(landing)
              .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))
    report = ingest.ingest(spark, folder, os.path.join(tmp_dir, "m1"), os.path.join(tmp_dir, "s1"),
                           os.path.join(tmp_dir, "w1"))
    by_name = Counter((os.path.basename(r["path"]), r["member"], r["row_count"]) for r in report.collect())
    want = ingest.ingest(spark, table, os.path.join(tmp_dir, "m2"), os.path.join(tmp_dir, "s2"),
                         os.path.join(tmp_dir, "w2"))
    assert by_name == Counter((os.path.basename(r["path"]), r["member"], r["row_count"]) for r in want.collect())
    streamed = stream_archives.run_archive_ingest(
        spark, stream_archives.landing_folder_stream(spark, os.path.join(tmp_dir, "landing")),
        os.path.join(tmp_dir, "m3"), os.path.join(tmp_dir, "s3"), os.path.join(tmp_dir, "job"))
    got = Counter((os.path.basename(r["path"]), r["member"], r["row_count"])
                  for r in stream_archives.staged_members(streamed).collect())
    assert got == by_name


def write_zip(path: str, members: dict[str, str]) -> None:
    with zipfile.ZipFile(path, "w") as z:
        for name, content in members.items():
            z.writestr(name, content)


def test_restart_after_staging_replaces_members_that_are_now_empty_or_gone(spark, tmp_dir):
    landing, stage = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "stage")
    os.makedirs(landing)
    write_zip(f"{landing}/a.zip", {"x.csv": "id\n1\n2\n", "y.csv": "id\n1\n", "z.csv": "id\n5\n"})
    ingest.stage_archives(spark, A.zip_files(spark, landing), stage)  # stopped here: nothing is in the manifest
    write_zip(f"{landing}/a.zip", {"x.csv": "id\n", "z.csv": "id\n" + "7" * 140_000 + "\n"})
    report = ingest.ingest_folder(spark, landing, os.path.join(tmp_dir, "manifest"), stage, os.path.join(tmp_dir, "w"))
    assert sorted((r["member"], r["row_count"]) for r in report.collect()) == [("x.csv", 0), ("z.csv", 1)]
    staged = ingest.staged_records(spark, stage).collect()
    assert [(r["member"], len(r["record"]["id"])) for r in staged] == [("z.csv", 140_000)]


def test_done_files_of_a_landing_folder_are_never_opened(spark, tmp_dir, monkeypatch):
    landing, manifest, stage = (os.path.join(tmp_dir, x) for x in ("landing", "manifest", "stage"))
    os.makedirs(landing)
    write_zip(f"{landing}/done.zip", {"x.csv": "id\n1\n"})
    assert ingest.ingest_folder(spark, landing, manifest, stage).count() == 1
    write_zip(f"{landing}/new [1].zip", {"x.csv": "id\n1\n2\n"})
    opened = []
    staging = ingest.stage_archives
    monkeypatch.setattr(ingest, "stage_archives", lambda s, contents, d: (opened.extend(contents.inputFiles()), staging(s, contents, d)))
    report = ingest.ingest_folder(spark, landing, manifest, stage).collect()
    assert [(r["member"], r["row_count"]) for r in report] == [("x.csv", 2)]
    assert len(opened) == 1 and "done" not in opened[0]
    assert ingest.ingest_folder(spark, landing, manifest, stage).collect() == []
    assert ingest.staged_records(spark, stage).count() == 3
