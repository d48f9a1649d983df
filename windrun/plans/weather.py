"""Jobs that report how weather relates to game results against the totals line.

In the six standard reports, a game without a line counts as not Over. Set `decided_only` to exclude
those games instead.
"""

from pyspark.sql import DataFrame, SparkSession

from windrun.functions.wind import STRONG_WIND_MPH
from windrun.operators.columns import union_all
from windrun.parallel import map_concurrently
from windrun.plans.inputs import sheet_games, load_games_with_weather
from windrun.reports import weather as reports
from windrun.sources.output import JobOutput
from windrun.sources.tables import read_table
from windrun.stages.local_weather import count_conditions


def weather_report_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    decided_only: bool = False,
    temp_bins: int = reports.TEMP_BINS,
    strong_wind_mph: float = STRONG_WIND_MPH,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the six standard reports as Parquet or CSV, partitioned by segment.

    Returns the written reports as one long-format table keyed by segment, report, group and measure.
    """
    output = JobOutput(spark, output_dir, "weather_report_bundle")
    tables = reports.build_standard_reports(
        _load_report_games(spark, data_dir, decided_only), temp_bins, strong_wind_mph
    )

    def write_report(name: str) -> DataFrame:
        return reports.unpivot_report(
            name, output.write(tables[name], name, ["segment"], file_format)
        )

    return union_all(map_concurrently(spark, write_report, tables).values())


def stats_by_outcome(
    spark: SparkSession, data_dir: str, *, decided_only: bool = False
) -> DataFrame:
    """Compare the weather in games that went Over with all other games.

    Returns the mean and standard deviation of differential, temperature, wind speed and precipitation
    per segment and outcome.
    """
    return reports.summarize_by_outcome(
        _load_report_games(spark, data_dir, decided_only)
    )


def stats_by_wind(
    spark: SparkSession, data_dir: str, *, decided_only: bool = False
) -> DataFrame:
    """Compare results against the line for wind blowing in, out or across the field.

    Returns the differential and Over rate per segment and wind category.
    """
    return reports.summarize_by_wind(_load_report_games(spark, data_dir, decided_only))


def stats_by_wind_strength(
    spark: SparkSession,
    data_dir: str,
    *,
    decided_only: bool = False,
    strong_wind_mph: float = STRONG_WIND_MPH,
) -> DataFrame:
    """Compare results against the line for strong and weak winds.

    Like `stats_by_wind`, but groups winds above `strong_wind_mph` separately.
    """
    return reports.summarize_by_wind_strength(
        _load_report_games(spark, data_dir, decided_only), strong_wind_mph
    )


def stats_by_temp_quartile(
    spark: SparkSession,
    data_dir: str,
    *,
    decided_only: bool = False,
    temp_bins: int = reports.TEMP_BINS,
) -> DataFrame:
    """Show whether warm games go Over more often than cold ones.

    Returns the temperature range, differential and Over rate per segment and exact temperature quartile.
    Set `temp_bins` to use a different number of equal-frequency bins.
    """
    return reports.summarize_by_temp_quartile(
        _load_report_games(spark, data_dir, decided_only), temp_bins
    )


def stats_by_precip(
    spark: SparkSession, data_dir: str, *, decided_only: bool = False
) -> DataFrame:
    """Compare results against the line for wet and dry games.

    Returns the differential and Over rate per segment and precipitation flag. Null precipitation counts as dry.
    """
    return reports.summarize_by_precip(
        _load_report_games(spark, data_dir, decided_only)
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, *, decided_only: bool = False
) -> DataFrame:
    """Correlate weather measures with game results and with each other.

    Returns the Pearson correlation per segment for all 100 ordered pairs of the differential, the Over flag
    and eight weather measures. Each pair uses the games where both values are non-null.
    """
    return reports.compute_correlations(
        _load_report_games(spark, data_dir, decided_only)
    )


def weather_payout_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the conditions under which Over or Under bets were profitable.

    Returns mean payouts on a stake of 100, including pushes, for every combination of segment, season,
    wind and precipitation. `ALL` marks a subtotal.
    """
    return reports.build_payout_cube(sheet_games(spark, data_dir))


def stadium_weather_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the stadiums where weather is least priced into the line.

    Fits separate least-squares regressions of the differential on temperature, precipitation and the
    along-field wind component for each stadium.
    """
    return reports.fit_stadium_regressions(sheet_games(spark, data_dir))


def approx_weather_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each weather column's quartiles in one pass; exact quartiles need several.

    Returns one row per segment and column. Counts, minimums and maximums are exact, and quartiles have
    a rank error of at most 0.05%.
    """
    return reports.estimate_quartiles(sheet_games(spark, data_dir))


def wind_averaging_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error from using an arithmetic mean of wind directions instead of a circular mean.

    Counts games by their wind category under each method and reports the angle between the two means.
    """
    return reports.compare_wind_averaging(load_games_with_weather(spark, data_dir))


def weather_condition_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per stadium and weather condition, such as `Fog`."""
    return count_conditions(read_table(spark, data_dir, "weather_local"))


def _load_report_games(
    spark: SparkSession, data_dir: str, decided_only: bool
) -> DataFrame:
    return reports.drop_pushes(sheet_games(spark, data_dir), decided_only)
