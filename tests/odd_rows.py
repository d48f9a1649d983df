"""Randomized edge-case rows, sampled from small value pools so ties, gaps and boundaries often coincide.

All data is synthetic, including the deliberately malformed timestamps and JSON. IDs are negative
so these rows can be added to other tables without key collisions.
"""

import json
import math
import random
from collections.abc import Callable

from tests.tables import parse_timestamp
from windrun.sources.schemas import HOURLY_SOURCE_FIELDS

START_TIMES = [
    "2024-03-10T02:30:00Z",
    "2024-03-09T19:30:00-07:00",
    "2024-03-10T01:00:00Z",
    "2024-03-10T04:00:00Z",
    "2024-03-10T05:30:00+05:30",
    "2024-03-09T23:40:00Z",
    "2023-05-03T05:29:59Z",
    "2023-05-03T05:30:00Z",
    "2021-01-01T00:00:00Z",
    "2026-01-01T00:00:00Z",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "TBD",
    "2023-02-29T10:00:00Z",
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00Z\n",
]
TIMESTAMPS = [
    "2020-12-01T00:00:00",
    "2023-05-03T00:00:00",
    "2023-05-03T05:30:00",
    "2024-03-08T00:00:00",
    "2024-03-08T23:59:59.999999",
    "2024-03-09T12:00:00.250001",
    "2024-03-10T00:00:00",
    "2024-03-10T02:30:00",
    "2024-03-10T02:30:00.000001",
    "2025-12-31T00:00:00",
    "2026-02-01T00:00:00",
]
HOURS = [
    "2024-03-09T23:00",
    *(f"2024-03-10T0{hour}:00" for hour in range(7)),
    *(f"2023-05-03T0{hour}:00" for hour in (5, 7)),
    "2024-03-10T02:30",
    "2024-03-10T02:00:00",
    "2023-02-29T01:00",
    "n/a",
    None,
]
TEAMS = [
    "St. Elm Owls",
    " st elm OWLS\t",
    "São Real",
    "SÃO – REAL.",
    "São Real",
    "Sao Real",
    "...",
    None,
]
EVENT_IDS = [f"odd-{i}" for i in range(60)]
STADIUM_IDS = [-1, -1, -2, -3, -4, -5, -6, -9]
BOOKS = ["alpha", "Alpha", "be.ta `x`", "it's ${odd} \\", "", None]
LINES = [7.0, 7.5, 8.0, 8.0, 9.5, None, math.nan]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"teams": {"home": ',
    '{"teams": {}} trailing',
    '[{"teams": {}}]',
    '{"teams": []}',
    "{'teams': {}}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    return _RowGenerator(random.Random(seed)).tables()


class _RowGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.pick = rng.choice
        self.chance = rng.random
        self.shuffle = rng.shuffle

    def tables(self) -> dict[str, list[dict]]:
        return {
            "event_snapshots": self.feed("response_id", 30, self.event_snapshot),
            "event_master": [
                self.event() | {"event_id": event_id} for event_id in EVENT_IDS[:35]
            ],
            "schedule_games": self.feed("listing_id", 220, self.listing),
            "boxscores": self.feed("response_id", 120, self.boxscore),
            "odds_snapshots": self.feed("response_id", 700, self.odds_snapshot),
            "weather_hourly": self.feed(
                "response_id", 40, lambda: self.weather(HOURLY_SOURCE_FIELDS.values())
            ),
            "weather_local": self.feed("response_id", 50, self.local_weather),
            "venue_feed": self.feed("entry_id", 14, self.venue),
            "stadiums": self.stadiums(),
            "game_sheet": [
                self.game() | {"event_id": event_id} for event_id in EVENT_IDS
            ]
            + self.twins(),
            "upcoming_games": [self.game() | {"slate_row": -i} for i in range(1, 30)],
        }

    def feed(
        self, id_column: str, count: int, make_row: Callable[[], dict]
    ) -> list[dict]:
        """Generate shuffled rows with sequential negative IDs, duplicating some to simulate redelivery."""
        landing_dates = ["2024-03-11", "2024-03-11", "2025-07-01", "2026-03-01"]
        rows = [
            make_row()
            | {id_column: -i, "landed_at": parse_timestamp(self.pick(landing_dates))}
            for i in range(1, count)
        ]
        rows += rows[::7]
        self.shuffle(rows)
        return rows

    def maybe(self, value: object, null_probability: float = 0.06) -> object:
        return None if self.chance() < null_probability else value

    def several(self, make_element: Callable[[], object], *lengths: int) -> object:
        return self.maybe(
            [self.maybe(make_element(), 0.03) for _ in range(self.pick(lengths))]
        )

    def start(self) -> str | None:
        return self.pick(INVALID_TIMESTAMPS if self.chance() < 0.1 else START_TIMES)

    def measure(self) -> float | None:
        return self.pick(
            [
                0.0,
                -0.0,
                10.0,
                10.5,
                50.0,
                130.0,
                180.0,
                230.0,
                310.0,
                360.0,
                None,
                math.nan,
            ]
        )

    def sides(self, make_side: Callable[[], dict]) -> object:
        return self.maybe(
            {side: self.maybe(make_side(), 0.03) for side in ("home", "away")}, 0.03
        )

    def event(self) -> dict:
        teams = {"home_team": self.pick(TEAMS), "away_team": self.pick(TEAMS)}
        return {
            "id": self.maybe(self.pick(EVENT_IDS)),
            "commence_time": self.start(),
            **teams,
        }

    def event_snapshot(self) -> dict:
        league = self.pick(["odd_north", "odd_north", "odd_south", "odd_future"])
        snapshot_time = (
            TIMESTAMPS[-1] if league == "odd_future" else self.pick(TIMESTAMPS)
        )
        return {
            "sport_key": league,
            "snapshot_ts": parse_timestamp(snapshot_time),
            "event_list": self.several(self.event, 0, 12, 25),
        }

    def listing(self) -> dict:
        linescore = {
            "current_inning": self.maybe(9, 0.5),
            "teams": self.maybe(
                self.sides(lambda: {"runs": self.pick([3, 4, None])}), 0.3
            ),
        }
        status = {
            "detailed_state": self.pick(["Final", "Final", "final"]),
            "status_code": self.pick("FFD"),
        }
        return {
            "sport_key": self.pick(["odd_north", "odd_south", "odd_unknown"]),
            "game_pk": self.maybe(self.pick(range(-60, 0))),
            "game_date": self.start(),
            "stadium_id": self.maybe(self.pick(STADIUM_IDS)),
            "season": self.pick(
                ["2023", "2024", "2024", "2024", "2026", "1999", "", "20/24", None]
            ),
            "game_type": self.pick(["R", "R", "R", "R", "R", "W", "S", "r", None]),
            "day_night": self.pick(["day", "night", "Day", None]),
            "game_status": self.maybe(status),
            "teams": self.sides(
                lambda: {
                    "score": self.maybe(self.pick([3, 4])),
                    "team": {"name": self.pick(TEAMS)},
                }
            ),
            "linescore": self.maybe(linescore),
            "weather": self.pick([None, {}, {"temp": "71"}]),
            "decisions": self.pick(
                [None, {}, {"winner": {}}, {"save": {"id": 5, "full_name": "Ash Reed"}}]
            ),
        }

    def boxscore(self) -> dict:
        def make_team_stats() -> dict:
            batting = {
                "runs": self.pick([3, 4, None]),
                "atBats": self.pick([0, 30]),
                "homeRuns": 1,
            }
            pitching = {
                "inningsPitched": self.pick(["8.2", "9", "8.2.1", "", None]),
                "earnedRuns": 2,
            }
            return {
                "teamStats": self.pick(
                    [{"batting": batting, "pitching": pitching}] * 4 + [{}, "n/a"]
                )
            }

        game_info = {
            "attendance": self.pick(["31,204", "", "-5", "1e3", "99999999999", " 12"]),
            "gameDurationMinutes": self.pick(["184", "3:04", None]),
            "firstPitch": self.start(),
        }
        body = json.dumps(
            {
                "gameInfo": self.pick([game_info, game_info, [1]]),
                "teams": self.sides(make_team_stats),
            },
            indent=1,
        )
        is_malformed = self.chance() < 0.3
        return {
            "game_pk": self.pick(range(-50, 0)),
            "body": self.pick(MALFORMED_BODIES) if is_malformed else body,
        }

    def odds_snapshot(self) -> dict:
        odds_format = self.pick(
            ["decimal", "decimal", "american", "american", "fractional"]
        )
        prices = (
            [-160.0, -800.0, 150.0, 100.0, 0.0]
            if odds_format == "american"
            else [1.0, 1.9, 1.9, 2.1]
        )

        def make_outcome() -> dict:
            name = self.pick(["Over", "Under"] * 4 + ["over", None])
            return {
                "name": name,
                "price": self.pick([*prices, *prices, None, math.nan]),
                "point": self.pick(LINES),
            }

        def make_market() -> dict:
            key = self.pick(["totals"] * 4 + ["Totals", "spreads", None])
            return {"key": key, "outcomes": self.several(make_outcome, 0, 2, 3, 4, 5)}

        def make_bookmaker() -> dict:
            return {
                "key": self.pick(BOOKS),
                "markets": self.several(make_market, 0, 1, 2, 3),
            }

        return {
            "event_id": self.pick(EVENT_IDS[:1] if self.chance() < 0.2 else EVENT_IDS),
            "snapshot_ts": parse_timestamp(self.pick(TIMESTAMPS)),
            "odds_format": odds_format,
            "bookmakers": self.several(make_bookmaker, 0, 2, 5, 9),
        }

    def weather(self, hourly_fields: object) -> dict:
        hourly = {
            name: self.several(self.measure, 3, 10, 10, 12) for name in hourly_fields
        }
        hourly["time"] = self.several(lambda: self.pick(HOURS), 0, 10, 10)
        hourly["weathercode"] = self.several(lambda: self.pick([0, 3, 61, 7]), 10)
        return {"stadium_id": self.pick(STADIUM_IDS), "hourly": self.maybe(hourly)}

    def local_weather(self) -> dict:
        hourly_fields = (
            "temperature_2m",
            "relativehumidity_2m",
            "wind_speed_10m",
            "wind_direction_10m",
        )
        return self.weather(hourly_fields) | {
            "utc_offset_seconds": self.pick([0, 0, 3600, -1800, 7, None])
        }

    def venue(self) -> dict:
        location = {
            "city": self.pick(["", "c" * 19, "🏟" * 20, None]),
            "default_coordinates": self.maybe({"latitude": self.measure()}),
        }
        return {
            "stadium_id": self.pick([*STADIUM_IDS, None]),
            "venue_name": self.pick(
                ["", " lead", "é" * 34, "é" * 35, "🏟 Bowl", "Ａ Field", None]
            ),
            "venue_location": self.maybe(location, 0.2),
            "field_info": self.pick([None, {}, {"description": "Grass"}]),
        }

    def stadiums(self) -> list[dict]:
        fields = (
            "stadium_name",
            "latitude",
            "longitude",
            "compass_bearing",
            "outdoor_only",
        )
        rows = [
            ("L'Odd \\ Park", 1.0, 2.0, 0.0, "Yes"),
            ("St. Ödön `Dome`", 1.0, 2.0, 360.0, "No"),
            ("St. Ödön `Dome`", 1.0, 2.0, math.nan, "Yes"),
            ("", 1.0, 2.0, 50.0, "Yes"),
            ("Nowhere", math.nan, 2.0, 10.0, "Yes"),
            ("Lower", 1.0, 2.0, None, "yes"),
        ]
        return [
            dict(zip(fields, row), stadium_id=-i) for i, row in enumerate(rows, start=1)
        ]

    def game(self) -> dict:
        odds = {
            "total_line": self.pick(LINES),
            "over_odds": self.pick([1.9, None]),
            "under_odds": self.pick([1.8, math.nan]),
            "sportbook": self.pick(BOOKS),
        }
        return {
            "commence_time": parse_timestamp(self.pick(TIMESTAMPS)),
            "home_team": self.pick(TEAMS[:-1]),
            "away_team": self.pick(TEAMS[:-1]),
            "game_pk": self.pick([-1, -2]),
            "home_score": self.pick([0, 4, 5]),
            "away_score": self.pick([3, 4]),
            "stadium_id": self.pick(STADIUM_IDS),
            **self.pick([odds, odds, {}]),
            **{name: self.measure() for name in HOURLY_SOURCE_FIELDS},
        }

    def twins(self) -> list[dict]:
        game = self.game() | {"stadium_id": -1, "temp_f": None}
        return [
            game | {"event_id": f"twin-{i}", "game_pk": -(i % 2)} for i in range(12)
        ]
