"""Builders of small landed responses for tests.

Everything here is made up for the tests: team and player names, scores and
timestamps are invented, and some bodies are deliberately broken.
"""

from __future__ import annotations

import json
from datetime import datetime

from touchline import schemas


def envelope(name="Test League", season="2024"):
    return {"competition": {"name": name, "code": "TL"}, "filters": {"season": season}}


def match(mid, home, away, hs, as_, date, status="FINISHED", matchday=1, drop=()):
    e = {
        "id": mid,
        "utcDate": date,
        "status": status,
        "matchday": matchday,
        "homeTeam": {"id": 1, "name": home},
        "awayTeam": {"id": 2, "name": away},
        "score": {"winner": None, "fullTime": {"home": hs, "away": as_}},
    }
    for path in drop:
        parts = path.split(".")
        node = e
        for p in parts[:-1]:
            node = node[p]
        del node[parts[-1]]
    return e


def standing(team, position, played, won, draw, lost, gf, ga, points):
    return {
        "position": position,
        "team": {"id": position, "name": team},
        "playedGames": played,
        "won": won,
        "draw": draw,
        "lost": lost,
        "points": points,
        "goalsFor": gf,
        "goalsAgainst": ga,
        "goalDifference": gf - ga,
    }


def scorer(player, team, goals, assists=None, penalties=None, keep_optional=True):
    e = {"player": {"id": 1, "name": player}, "team": {"id": 1, "name": team}, "goals": goals}
    if keep_optional:
        e["assists"] = assists
        e["penalties"] = penalties
    return e


def row(response_id, endpoint, body, fetched, landed=None, status=200, code="TL", page=1):
    text = body if isinstance(body, str) else json.dumps(body)
    fetched_at = datetime.fromisoformat(fetched)
    landed_at = datetime.fromisoformat(landed) if landed else fetched_at
    return (response_id, endpoint, code, None, page, fetched_at, landed_at, status, text)


def feed(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED_RESPONSES)
