"""The star's inputs come from the newest archive of each file, staged or not."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starforge.plans import ingest
from starforge.sources import archives as A
from starforge.sources.tables import read_table

NAMES = ("games.csv", "clubs.csv", "competitions.csv")


def test_newest_files_are_read_from_staging(spark, sf001, tmp_dir):
    landed = read_table(spark, sf001, "landing_archives")
    listed = A.members(landed.select("path", "content")).join(landed.select("path", "modification_time"), "path")
    newest = listed.where("is_input").groupBy("member").agg(F.max(F.struct("modification_time", "path")).alias("v"))
    want = {r["member"]: r["v"]["path"] for r in newest.collect()}
    for case, seen in enumerate((landed, landed.where(~F.col("path").isin(*want.values())))):
        stage_dir = os.path.join(tmp_dir, f"stage{case}")
        ingest.ingest(spark, seen, os.path.join(tmp_dir, f"manifest{case}"), stage_dir)
        found = ingest.latest_inputs(spark, landed, stage_dir, NAMES)
        for name in NAMES:
            records = A.records(landed.where(F.col("path") == want[name]), only=(name,))
            columns = ["path", "row_number", F.to_json("record")]
            assert sorted(map(tuple, found[name].select(*columns).collect())) == sorted(map(tuple, records.select(*columns).collect()))
