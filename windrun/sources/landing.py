"""Read and write landing-zone feeds: JSON Lines with one API response or page per line.

Each line holds the API payload plus ingestion metadata added by the collector, such as the
response ID, arrival time and request key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.operators.columns import expand_struct
from windrun.sources.schemas import (
    INPUT_SCHEMAS,
    Columns,
    to_ddl,
    array_of_structs,
    struct,
)

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'",
    "columnNameOfCorruptRecord": "corrupt",
}
_ENVELOPE_FIELDS = ("response_id", "landed_at")
LISTINGS_PER_PAGE = 50
LINES_PER_FILE = 250_000


def _identity(table: DataFrame) -> DataFrame:
    return table


@dataclass(frozen=True)
class LineFormat:
    """A feed's JSON record schema, required fields, and conversions to and from table rows."""

    fields: Columns
    required: Sequence[str]
    unpack: Callable[[DataFrame], DataFrame] = _identity
    pack: Callable[[DataFrame], DataFrame] = _identity


@dataclass(frozen=True)
class LandedFeed:
    """A feed's parsed records. `line` holds the raw text of invalid records and is otherwise null."""

    name: str
    parsed: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The valid records, converted to the input table's schema."""
        valid_records = self.parsed.filter("line IS NULL").drop("line")
        return (
            LINE_FORMATS[self.name]
            .unpack(valid_records)
            .select(*INPUT_SCHEMAS[self.name])
        )

    @property
    def unreadable(self) -> DataFrame:
        """The raw text of records that are malformed or missing required fields."""
        return self.parsed.filter("line IS NOT NULL").select("line")


def write_landed(table: DataFrame, name: str, path: str) -> None:
    """Write rows of the named input table as compressed JSON Lines."""
    # Compressed files are not splittable, so cap the number of records per file.
    writer = (
        LINE_FORMATS[name]
        .pack(table)
        .write.options(maxRecordsPerFile=LINES_PER_FILE, **_JSON_OPTIONS)
    )
    writer.json(path, mode="overwrite", compression="lz4")


def read_landed(spark: SparkSession, name: str, path: str) -> LandedFeed:
    """Parse a JSON Lines feed. A record is valid only if it matches the schema and has all required fields."""
    fields = LINE_FORMATS[name].fields
    required = LINE_FORMATS[name].required
    record = F.from_json(
        "value", to_ddl({**fields, "corrupt": "string"}), _JSON_OPTIONS
    )
    parsed = (
        spark.read.text(path)
        .filter("trim(value) != ''")
        .select("value", expand_struct(record))
    )
    is_valid = " AND ".join(
        ["corrupt IS NULL", *(f"{field} IS NOT NULL" for field in required)]
    )
    return LandedFeed(
        name, parsed.selectExpr(*fields, f"IF({is_valid}, NULL, value) AS line")
    )


def _to_camel_case(text: str) -> str:
    """Convert snake_case to the APIs' camelCase, e.g. `left_on_base` to `leftOnBase`."""
    first, *rest = text.split("_")
    return first + "".join(part[0].upper() + part[1:] for part in rest)


def _build_event_format() -> LineFormat:
    api_names = {"snapshot_ts": "timestamp", "event_list": "data"}
    return LineFormat(
        {
            api_names.get(name, name): dtype
            for name, dtype in INPUT_SCHEMAS["event_snapshots"].items()
        },
        (*_ENVELOPE_FIELDS, "sport_key", "timestamp"),
        lambda records: records.withColumnsRenamed(
            {field: name for name, field in api_names.items()}
        ),
        lambda table: table.withColumnsRenamed(api_names),
    )


def _build_odds_format() -> LineFormat:
    columns = dict(INPUT_SCHEMAS["odds_snapshots"])
    payload_schema = {
        "timestamp": columns.pop("snapshot_ts"),
        "data": struct(bookmakers=columns.pop("bookmakers")),
    }
    return LineFormat(
        columns | payload_schema,
        (*_ENVELOPE_FIELDS, "event_id", "odds_format", "timestamp"),
        lambda records: records.selectExpr(
            *columns, "timestamp AS snapshot_ts", "data.bookmakers"
        ),
        lambda table: table.selectExpr(
            *columns, "snapshot_ts AS timestamp", "struct(bookmakers) AS data"
        ),
    )


def _build_schedule_format() -> LineFormat:
    """Build the schedule format: pages of games grouped by date. Struct casts rename fields by position."""
    columns = INPUT_SCHEMAS["schedule_games"] | {"stadium_id": struct(id="bigint")}
    api_names = {"stadium_id": "venue", "game_status": "status"}
    game_schema = _to_camel_case(
        struct(**{api_names.get(name, name): dtype for name, dtype in columns.items()})
    )

    def unpack(pages: DataFrame) -> DataFrame:
        # If the collector assigned no listing ID, derive one from the game's position to preserve feed order.
        position_sql = "shiftleft(page_no, 32) + shiftleft(date_pos, 16) + game_pos"
        return (
            pages.selectExpr("page_no", "posexplode(dates) AS (date_pos, day)")
            .selectExpr(
                "page_no", "date_pos", "posexplode(day.games) AS (game_pos, game)"
            )
            .selectExpr(
                f"{position_sql} AS place",
                f"inline(array(CAST(game AS {struct(**columns)})))",
            )
            .withColumns(
                {
                    "listing_id": F.coalesce("listing_id", "place"),
                    "stadium_id": F.col("stadium_id.id"),
                }
            )
        )

    def pack(listings: DataFrame) -> DataFrame:
        game_date_sql = "left(game.gameDate, 10)"
        dates_sql = f"""transform(array_distinct(transform(games, game -> {game_date_sql})), day ->
            named_struct('date', day, 'games', filter(games, game -> {game_date_sql} <=> day)))"""
        # Each page covers a fixed range of listing IDs, which bounds the size of collect_set.
        return (
            listings.withColumn("stadium_id", F.expr("named_struct('id', stadium_id)"))
            .selectExpr(
                f"listing_id div {LISTINGS_PER_PAGE} AS page_no",
                f"CAST(struct(*) AS {game_schema}) AS game",
            )
            .groupBy("page_no")
            .agg(F.expr("sort_array(collect_set(game)) AS games"))
            .selectExpr("page_no", f"{dates_sql} AS dates")
        )

    page_schema = {
        "page_no": "bigint",
        "dates": array_of_structs(date="string", games=f"array<{game_schema}>"),
    }
    return LineFormat(page_schema, ["page_no"], unpack, pack)


def _build_venue_format() -> LineFormat:
    """Build the venue format: pages of venues, with fallback IDs and field renames as in the schedule format."""
    columns = INPUT_SCHEMAS["venue_feed"]
    api_names = {"stadium_id": "id", "venue_name": "name", "venue_location": "location"}
    venue_schema = _to_camel_case(
        struct(**{api_names.get(name, name): dtype for name, dtype in columns.items()})
    )

    def unpack(pages: DataFrame) -> DataFrame:
        return (
            pages.selectExpr(
                "page_no",
                f"posexplode(CAST(venues AS {array_of_structs(**columns)})) AS (place, venue)",
            )
            .selectExpr("shiftleft(page_no, 32) + place AS place", "venue.*")
            .withColumn("entry_id", F.coalesce("entry_id", "place"))
        )

    def pack(entries: DataFrame) -> DataFrame:
        return entries.selectExpr(
            "entry_id AS page_no", f"array(CAST(struct(*) AS {venue_schema})) AS venues"
        )

    return LineFormat(
        {"page_no": "bigint", "venues": f"array<{venue_schema}>"},
        ["page_no"],
        unpack,
        pack,
    )


LINE_FORMATS = {
    "event_snapshots": _build_event_format(),
    "odds_snapshots": _build_odds_format(),
    "schedule_games": _build_schedule_format(),
    "venue_feed": _build_venue_format(),
    "boxscores": LineFormat(INPUT_SCHEMAS["boxscores"], (*_ENVELOPE_FIELDS, "game_pk")),
    "weather_hourly": LineFormat(
        INPUT_SCHEMAS["weather_hourly"], (*_ENVELOPE_FIELDS, "stadium_id")
    ),
    "weather_local": LineFormat(
        INPUT_SCHEMAS["weather_local"], (*_ENVELOPE_FIELDS, "stadium_id")
    ),
}
