"""Parse raw box score responses into one typed row per game."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrun.functions.numbers import whole_number
from windrun.functions.times import parse_time_text
from windrun.operators.columns import expand_struct
from windrun.operators.dedupe import keep_latest
from windrun.sources.schemas import columns_of_type, to_ddl, struct
from windrun.stages.schedule import SIDES

# Maps each team stat to its JSON key in the response body.
TEAM_STAT_KEYS = {
    "batting": {
        "at_bats": "atBats",
        "runs": "runs",
        "hits": "hits",
        "rbi": "rbi",
        "base_on_balls": "baseOnBalls",
        "strike_outs": "strikeOuts",
        "stolen_bases": "stolenBases",
        "doubles": "doubles",
        "triples": "triples",
        "home_runs": "homeRuns",
    },
    "pitching": {
        "pitches": "numberOfPitches",
        "strikes": "strikes",
        "earned_runs": "earnedRuns",
        "innings_pitched": "inningsPitched",
        "pitching_hits": "hits",
        "pitching_walks": "baseOnBalls",
        "pitching_strikeouts": "strikeOuts",
    },
}
_TEAM_FIELDS = {
    f"{side}_{stat}": f"document.teams.{side}.teamStats.{category}.{key}"
    for side in SIDES
    for category, stat_keys in TEAM_STAT_KEYS.items()
    for stat, key in stat_keys.items()
}
_GAME_FIELDS = {
    "attendance": (whole_number, "attendance"),
    "game_duration": (whole_number, "gameDurationMinutes"),
    "first_pitch": (parse_time_text, "firstPitch"),
}
STAT_COLUMNS = (*_TEAM_FIELDS, *_GAME_FIELDS)
QUARANTINE_SCHEMA = {
    "response_id": "bigint",
    "game_pk": "bigint",
    "body": "string",
    "reason": "string",
}

# Declare every field as a string so that quoted numbers are also parsed.
_TEAM_STATS_SCHEMA = {
    category: struct(**columns_of_type("string", *keys.values()))
    for category, keys in TEAM_STAT_KEYS.items()
}
_DOCUMENT_TYPE = struct(
    teams=struct(
        **columns_of_type(struct(teamStats=struct(**_TEAM_STATS_SCHEMA)), *SIDES)
    ),
    gameInfo=struct(**{key: "string" for _, key in _GAME_FIELDS.values()}),
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_responses(
    responses: DataFrame, figures: Sequence[str] = STAT_COLUMNS
) -> DataFrame:
    """Parse each response's stats, leaving missing ones null. Invalid responses keep `body` and get a `reason`."""
    # Spark's JSON parser ignores trailing content and recovers from syntax errors in declared fields, but not in
    # skipped fields. To validate strictly, embed the body in a wrapper object twice, first in a skipped array. The
    # final `whole` key is reached only if the body is a single well-formed value with no trailing content.
    wrapped = F.concat(
        F.lit('{"skipped":['),
        "body",
        F.lit('],"document":'),
        "body",
        F.lit(',"whole":true}'),
    )
    parsed = F.from_json(
        wrapped,
        to_ddl({"document": _DOCUMENT_TYPE, "whole": "boolean"}),
        _STRICT_JSON_OPTIONS,
    )
    reason = """CASE WHEN body IS NULL THEN 'no_body'
                     WHEN whole IS NULL THEN 'broken_json'
                     WHEN document.teams IS NULL THEN 'no_teams' END"""
    documents = responses.select(
        "response_id", "game_pk", "body", expand_struct(parsed)
    )
    return documents.withColumn("reason", F.expr(reason)).select(
        "game_pk",
        "response_id",
        *(_extract_stat(name) for name in figures),
        F.expr("IF(reason IS NULL, NULL, body) AS body"),
        "reason",
    )


def get_latest_valid_responses(parsed: DataFrame) -> DataFrame:
    """Return the latest valid response for each game, without merging in values from earlier responses."""
    valid = parsed.filter("reason IS NULL").drop("body", "reason")
    return keep_latest(valid, ["game_pk"], ["response_id"])


def get_invalid_responses(parsed: DataFrame) -> DataFrame:
    """Return invalid responses with their body and rejection reason, deduplicated by `response_id`."""
    return (
        parsed.filter("reason IS NOT NULL")
        .select(*QUARANTINE_SCHEMA)
        .dropDuplicates(["response_id"])
    )


def with_defaults(boxscores: DataFrame) -> DataFrame:
    """Fill null team counts with 0 and null innings pitched with an empty string."""
    team_columns = [name for name in boxscores.columns if name in _TEAM_FIELDS]
    return boxscores.fillna(
        {name: "" if _is_text_stat(name) else 0 for name in team_columns}
    )


def game_boxscores(
    responses: DataFrame, figures: Sequence[str] = STAT_COLUMNS
) -> DataFrame:
    """Return one row per game with a valid box score, including `response_id` and stats with defaults applied."""
    return with_defaults(
        get_latest_valid_responses(parse_responses(responses, figures))
    )


def _is_text_stat(name: str) -> bool:
    return name.endswith("innings_pitched")


def _extract_stat(name: str) -> Column:
    if name in _GAME_FIELDS:
        parser, key = _GAME_FIELDS[name]
        return parser(f"document.gameInfo.{key}").alias(name)
    data_type = "string" if _is_text_stat(name) else "int"
    return F.expr(f"try_cast({_TEAM_FIELDS[name]} AS {data_type}) AS {name}")
