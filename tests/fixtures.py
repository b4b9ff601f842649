"""A six-game football export with hand-derived star tables.

All rows are made up for the tests. They cover unsorted dates, a shared date,
a leap day, float-formatted goals, missing scores, a two-digit score, a
missing club, club ids with no listing, an unplayed competition, quoting,
padding and an unused column.
"""

from __future__ import annotations

import datetime as dt
import os

GAMES_CSV = """game_id,competition_id,season,date,home_club_id,away_club_id,home_club_goals,away_club_goals,note
101,GB1,2020,2021-01-02,1,2,2,1,"extra, ignored"
102,GB1,2019,2020-02-29,2,1,0,3,
103,CL,2020,2021-01-02,3,1,1.0,1.0,
104,CL,2020,2020-12-31,1,99,,,
105,XX9,2019,2019-08-10,,2,10,9,
106,GB1,2021,2021-08-15,3,2,2,NA,
"""

CLUBS_CSV = """club_id,name,total_market_value,squad_size
1,"  Alder Town ",12.5,25
2,"Birch ""B"", United",,30
3,Čedar  SK,NA,
"""

COMPETITIONS_CSV = """competition_id,name,country_name
GB1,first-division,England
CL,continental-cup,
ES1,unused-league,Spain
"""

PLAYERS_CSV = """player_id,name,country_of_birth,country_of_citizenship
7,Ada Stone,Poland,Poland
8,Émile Roux,,France
9,Kai Noor,NA,Namibia
"""

D = dt.date
EXPECTED = {
    "surrogate_dim_season": [(1, "2019"), (2, "2020"), (3, "2021")],
    "surrogate_dim_time": [
        (1, D(2019, 8, 10), 2019, 8, 10, "Saturday"),
        (2, D(2020, 2, 29), 2020, 2, 29, "Saturday"),
        (3, D(2020, 12, 31), 2020, 12, 31, "Thursday"),
        (4, D(2021, 1, 2), 2021, 1, 2, "Saturday"),
        (5, D(2021, 8, 15), 2021, 8, 15, "Sunday"),
    ],
    "surrogate_dim_club": [(1, "Alder Town"), (2, 'Birch "B", United'), (3, "Čedar  SK")],
    "surrogate_dim_competition": [
        ("GB1", "first-division", "England"), ("CL", "continental-cup", None), ("ES1", "unused-league", "Spain"),
    ],
    "surrogate_fact_match": [
        (101, 2, 1, 1, 2, "GB1", 4, 2), (102, 0, 3, 2, 1, "GB1", 2, 1), (103, 1, 1, 3, 1, "CL", 4, 2),
        (104, None, None, 1, 99, "CL", 3, 2), (105, 10, 9, None, 2, "XX9", 1, 1), (106, 2, None, 3, 2, "GB1", 5, 3),
    ],
    "natural_dim_time": [(d, d) for d in (D(2019, 8, 10), D(2020, 2, 29), D(2020, 12, 31), D(2021, 1, 2), D(2021, 8, 15))],
    "natural_dim_season": [("2019", "2019"), ("2020", "2020"), ("2021", "2021")],
    "natural_dim_players": [
        ("7", "Ada Stone", "Poland", "Poland"), ("8", "Émile Roux", None, "France"), ("9", "Kai Noor", None, "Namibia"),
    ],
    "natural_dim_clubs": [
        ("1", "  Alder Town ", "12.5", 25), ("2", 'Birch "B", United', None, 30), ("3", "Čedar  SK", None, None),
    ],
    "natural_dim_competitions": [("GB1", "N/A"), ("CL", "N/A"), ("XX9", "N/A")],
    "natural_fact_matches": [
        ("101", D(2021, 1, 2), "2020", "GB1", "1", "2", 2, 1, "Home Win"),
        ("102", D(2020, 2, 29), "2019", "GB1", "2", "1", 0, 3, "Away Win"),
        ("103", D(2021, 1, 2), "2020", "CL", "3", "1", 1, 1, "Draw"),
        ("104", D(2020, 12, 31), "2020", "CL", "1", "99", None, None, "Draw"),
        ("105", D(2019, 8, 10), "2019", "XX9", None, "2", 10, 9, "Home Win"),
        ("106", D(2021, 8, 15), "2021", "GB1", "3", "2", 2, None, "Draw"),
    ],
}


def write_inputs(folder: str, **overrides: str) -> str:
    """Write the four CSV inputs into ``folder`` (a name=text override replaces one)."""
    texts = {"games": GAMES_CSV, "clubs": CLUBS_CSV, "competitions": COMPETITIONS_CSV, "players": PLAYERS_CSV}
    texts.update(overrides)
    os.makedirs(folder, exist_ok=True)
    for name, text in texts.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    return folder
