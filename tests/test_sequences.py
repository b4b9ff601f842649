"""Graph and run reports checked against plain Python over the same rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starforge.operators import graph, runs
from starforge.plans import analytics
from starforge.plans.surrogate_star import load_games


def _games(spark, base):
    return load_games(spark, base)


def test_components_equal_union_find(spark, sf01):
    games = spark.read.parquet(os.path.join(sf01, "games.parquet"))
    got = {r["club_id"]: (r["component_id"], r["component_size"])
           for r in analytics.club_match_components(games).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in games.select("home_club_id", "away_club_id").collect():
        ids = [i for i in (r[0], r[1]) if i is not None]
        for i in ids:
            parent.setdefault(i, i)
        if len(ids) == 2:
            a, b = find(ids[0]), find(ids[1])
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    assert got == want


def test_components_of_a_long_chain_and_isolated_vertex(spark):
    # A path 1-2-...-40 plus a separate pair and a self-match.
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (200, 200)]
    games = spark.createDataFrame(pairs, "home_club_id long, away_club_id long")
    got = {r["club_id"]: (r["component_id"], r["component_size"])
           for r in analytics.club_match_components(games).collect()}
    assert got[40] == (1, 40) and got[101] == (100, 2) and got[200] == (200, 1)


def test_longest_runs_equal_a_python_scan(spark):
    # Made-up outcomes for three clubs over a few days; several matches share a day.
    rows = []
    outcomes = {1: "WWLWWWDLW", 2: "LLLL", 3: "DDDWWD"}
    for club, seq in outcomes.items():
        for i, o in enumerate(seq):
            rows.append((club, i // 2, 10 * i + club, o != "L"))
    events = spark.createDataFrame(rows, "club long, day int, game long, ok boolean")
    got = {r["club"]: (r["events"], r["longest"]) for r in
           runs.longest_runs(events, "club", "day", "game", F.col("ok")).collect()}

    def longest(seq):
        best = cur = 0
        for o in seq:
            cur = cur + 1 if o != "L" else 0
            best = max(best, cur)
        return best

    assert got == {c: (len(s), longest(s)) for c, s in outcomes.items()}


def test_a_long_chain_settles_in_few_rounds(spark, monkeypatch):
    order = [*range(2, 1001, 2), *range(999, 0, -2)]
    pairs = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    rounds = []
    step = graph._link_larger
    monkeypatch.setattr(graph, "_link_larger", lambda edges: rounds.append(1) or step(edges))
    found = graph.component_roots(graph.undirected_edges(pairs, "a", "b")).collect()
    assert {r["vertex"]: r["component"] for r in found} == {i: 1 for i in range(2, 1001)}
    assert len(rounds) <= 24


def test_more_events_are_shared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(runs, "EVENTS_PER_TASK", 10)
    events = spark.range(1000).selectExpr("id % 7 AS club", "id div 100 AS day", "id AS game", "id % 5 > 0 AS ok")
    found = runs.longest_runs(events, "club", "day", "game", F.col("ok"))
    assert found.rdd.getNumPartitions() == 100
    assert {r["longest"] for r in found.collect()} == {4}
