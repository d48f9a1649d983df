"""Assign games to segments using the manually maintained stadium table, and process the venue feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.functions.text import truncate_text
from windrun.operators.bounded import is_small
from windrun.operators.dedupe import keep_earliest
from windrun.operators.joins import lookup_join
from windrun.operators.ordering import number_rows
from windrun.sources.schemas import STADIUM_COLUMNS

# Open-air games, roofed games, and games that cannot be analysed.
OPEN_AIR = "Main"
ROOFED = "IndoorExtras"
UNUSABLE = "Extras"
SEGMENTS = (OPEN_AIR, ROOFED)
IS_USABLE = f"segment != '{UNUSABLE}'"

# Broadcast threshold. Venue tables do not grow with game volume, but larger ones fall back to a shuffle join.
VENUE_LIST_BYTES = 8 << 20
NAME_WIDTH, CITY_WIDTH = 34, 19


def join_venues(games: DataFrame, venues: DataFrame, how: str = "left") -> DataFrame:
    """Join games to a table with one row per `stadium_id`, broadcasting it if it is small enough."""
    if is_small(venues, VENUE_LIST_BYTES):
        return games.join(F.broadcast(venues), "stadium_id", how)
    return lookup_join(games, venues, ["stadium_id"], how)


def locate(games: DataFrame, stadiums: DataFrame, eligible: str = "true") -> DataFrame:
    """Add the stadium's attributes and the game's `segment`.

    A game is usable only if it satisfies `eligible` and its stadium has coordinates and a valid `outdoor_only` flag.
    """
    is_eligible_with_coords = (
        f"({eligible}) AND latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    return join_venues(
        games, stadiums.select("stadium_id", *STADIUM_COLUMNS)
    ).selectExpr(
        *games.columns,
        *STADIUM_COLUMNS,
        f"""CASE WHEN {is_eligible_with_coords} AND outdoor_only = 'Yes' THEN '{OPEN_AIR}'
                 WHEN {is_eligible_with_coords} AND outdoor_only = 'No' THEN '{ROOFED}'
                 ELSE '{UNUSABLE}' END AS segment""",
    )


def flatten_venue_entries(feed: DataFrame) -> DataFrame:
    """Flatten the venue feed and drop exact duplicates."""
    return feed.selectExpr(
        "entry_id",
        "stadium_id",
        "venue_name AS stadium_name",
        "venue_location.city",
        "venue_location.state AS state_name",
        "nanvl(venue_location.default_coordinates.latitude, NULL) AS latitude",
        "nanvl(venue_location.default_coordinates.longitude, NULL) AS longitude",
        "coalesce(field_info.description, '') AS field_info",
    ).distinct()


def deduplicate_venues(feed: DataFrame) -> DataFrame:
    """Return the earliest feed entry for each non-null `stadium_id`."""
    valid_entries = flatten_venue_entries(feed).filter("stadium_id IS NOT NULL")
    return keep_earliest(valid_entries, ["stadium_id"], ["entry_id"])


def catalog(feed: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Return the feed entries with an `in_stadiums` flag marking those found in the stadium table."""
    known_stadiums = stadiums.selectExpr("stadium_id", "true AS listed")
    entries = flatten_venue_entries(feed)
    return join_venues(entries, known_stadiums).selectExpr(
        *entries.columns, "listed IS NOT NULL AS in_stadiums"
    )


def build_venue_directory(feed: DataFrame) -> DataFrame:
    """Number the feed entries in name order, filling nulls and truncating long text for display."""
    entries = flatten_venue_entries(feed).withColumn(
        "sort_name", F.expr("coalesce(stadium_name, '')")
    )
    return number_rows(entries, "list_no", ["sort_name", "entry_id"]).select(
        "entry_id",
        "list_no",
        F.expr("coalesce(string(stadium_id), 'N/A') AS stadium_label"),
        truncate_text("coalesce(stadium_name, 'Unknown')", NAME_WIDTH).alias(
            "stadium_name"
        ),
        truncate_text("coalesce(city, 'Unknown')", CITY_WIDTH).alias("city"),
        F.expr("coalesce(state_name, 'N/A') AS state_name"),
    )
