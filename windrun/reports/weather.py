"""Reports on weather and over/under outcomes. The standard reports expect the output of `drop_pushes`."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrun.functions.numbers import zero_if_tiny
from windrun.functions.weather import precip_flag
from windrun.functions.wind import (
    STRONG_WIND_MPH,
    angular_distance,
    wind_category,
    wind_strength,
)
from windrun.operators.quantiles import exact_quantiles
from windrun.operators.regression import fit_linear_regressions
from windrun.sources.schemas import WEATHER_COLUMNS
from windrun.stages.games import Rules
from windrun.workspace import checkpoint

QUARTILES = (0.25, 0.5, 0.75)
TEMP_BINS = 4
# The relative rank error of percentile_approx is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000
# Exclude wind direction: linear correlation is not meaningful for a circular variable.
CORRELATION_COLUMNS = [
    "differential",
    "binary_outcome",
    *(column for column in WEATHER_COLUMNS if column != "wind_dir"),
]
SLOPE_VARIABLES = ["temp_f", "precipitation", "wind_vector"]
CUBE_DIMENSIONS = ["segment", "season", "wind_category", "precip_flag"]

DIFFERENTIAL_MEASURES = {
    "diff_count": "count(differential)",
    "diff_mean": "avg(differential)",
    "diff_std": "stddev_samp(differential)",
}
OVER_MEASURES = {**DIFFERENTIAL_MEASURES, "over_rate": "avg(binary_outcome)"}
WIND_SUMMARY_MEASURES = {
    "games": "count(*)",
    **OVER_MEASURES,
    "decided_over_rate": "try_divide(sum(binary_outcome), count(outcome))",
}
WEATHER_MEASURES = {
    "temp_mean": "avg(temp_f)",
    "temp_std": "stddev_samp(temp_f)",
    "wind_speed_mean": "avg(wind_speed_mph)",
    "wind_speed_std": "stddev_samp(wind_speed_mph)",
    "precip_mean": "avg(precipitation)",
    "precip_std": "stddev_samp(precipitation)",
}
# Grouping column and measures for each standard report except the correlation matrix.
GROUPED_REPORTS = {
    "stats_by_outcome": ("binary_outcome", DIFFERENTIAL_MEASURES | WEATHER_MEASURES),
    "stats_by_wind": ("wind_category", OVER_MEASURES),
    "stats_by_wind_strength": ("wind_strength", OVER_MEASURES),
    "stats_by_temp_quartile": (
        "temp_quartile",
        {"temp_min": "min(temp_f)", "temp_max": "max(temp_f)"} | OVER_MEASURES,
    ),
    "stats_by_precip": ("precip_flag", OVER_MEASURES),
}


def drop_pushes(games: DataFrame, decided_only: bool = False) -> DataFrame:
    """Filter out pushes and add `binary_outcome` (1 for Over, otherwise 0).

    Games without a line are kept and count as not Over, unless `decided_only` is set.
    """
    predicate = (
        "outcome IN ('Over', 'Under')" if decided_only else "NOT outcome <=> 'Push'"
    )
    return games.filter(predicate).withColumn(
        "binary_outcome", F.expr("int(outcome <=> 'Over')")
    )


def summarize_by_outcome(games: DataFrame) -> DataFrame:
    """Summarize differential, temperature, wind and precipitation for Over and non-Over games."""
    return _summarize(games, *GROUPED_REPORTS["stats_by_outcome"])


def summarize_by_wind(games: DataFrame, *extra_keys: str) -> DataFrame:
    """Summarize differential and Over rate by wind category and any extra grouping keys."""
    return _summarize(games, *GROUPED_REPORTS["stats_by_wind"], *extra_keys)


def summarize_by_wind_strength(
    games: DataFrame, strong_mph: float = STRONG_WIND_MPH
) -> DataFrame:
    """Summarize differential and Over rate by wind category, split into strong and weak winds."""
    return _summarize(
        _with_labels(games, strong_mph), *GROUPED_REPORTS["stats_by_wind_strength"]
    )


def summarize_by_precip(games: DataFrame) -> DataFrame:
    """Summarize differential and Over rate for games with and without precipitation."""
    return _summarize(_with_labels(games), *GROUPED_REPORTS["stats_by_precip"])


def with_temp_quartile(games: DataFrame, bins: int = TEMP_BINS) -> DataFrame:
    """Add `temp_quartile` (`Q1`, `Q2`, ...) using `bins` equal-frequency bins per segment. Ties share a bin."""
    if bins < 2:
        raise ValueError("Temperatures are compared in at least two bins.")
    quartile = F.when(F.expr("temp_f IS NULL"), None)
    probabilities = [bin_num / bins for bin_num in range(1, bins)]
    for (segment, _), edges in exact_quantiles(
        games, ["temp_f"], probabilities, "segment"
    ).items():
        for bin_num, edge in enumerate(edges, start=1):
            condition = F.expr(
                f"segment = '{segment}' AND temp_f <= double('{edge!r}')"
            )
            quartile = quartile.when(condition, f"Q{bin_num}")
    return games.withColumn("temp_quartile", quartile.otherwise(f"Q{bins}"))


def summarize_by_temp_quartile(games: DataFrame, bins: int = TEMP_BINS) -> DataFrame:
    """Summarize temperature range, differential and Over rate by temperature quartile."""
    return _summarize(
        with_temp_quartile(games, bins), *GROUPED_REPORTS["stats_by_temp_quartile"]
    )


def compute_correlations(games: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of variables, excluding nulls pairwise."""
    # One narrow aggregation over the pairs compiles and runs far faster than 55 wide ones.
    pairs = list(combinations_with_replacement(range(len(CORRELATION_COLUMNS)), 2))
    pair_structs = ", ".join(
        f"struct({i} AS pair_no, {a} AS a, {b} AS b)" for i, (a, b) in enumerate(pairs)
    )
    points = (
        games.selectExpr(
            "segment", f"array({', '.join(CORRELATION_COLUMNS)}) AS measured"
        )
        .selectExpr("*", f"inline(array({pair_structs}))")
        .selectExpr("segment", "pair_no", "measured[a] AS x", "measured[b] AS y")
    )
    # Collect each segment's 55 results into one map, then expand it to the full matrix with nulls for missing pairs.
    correlations = (
        fit_linear_regressions(points, ["segment", "pair_no"], "x", "y")
        .groupBy("segment")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(pair_no, correlation))) AS by_pair"
            )
        )
    )
    cells = {
        ordered_pair: i
        for i, pair in enumerate(pairs)
        for ordered_pair in (pair, pair[::-1])
    }
    cells_sql = ", ".join(
        f"'{CORRELATION_COLUMNS[a]}', '{CORRELATION_COLUMNS[b]}', {i}"
        for (a, b), i in cells.items()
    )
    matrix = correlations.selectExpr(
        "*", f"stack({len(cells)}, {cells_sql}) AS (variable_a, variable_b, pair_no)"
    )
    value = "try_element_at(by_pair, pair_no)"
    return matrix.selectExpr(
        "segment",
        "variable_a",
        "variable_b",
        f"IF(variable_a = variable_b, signum({value}), {value}) AS correlation",
    )


def build_standard_reports(
    games: DataFrame, temp_bins: int = TEMP_BINS, strong_mph: float = STRONG_WIND_MPH
) -> dict[str, DataFrame]:
    """Build all six reports, keyed by name. The five grouped reports share a single aggregation pass."""
    group_cols = [group_col for group_col, _ in GROUPED_REPORTS.values()]
    all_measures = {
        name: sql
        for _, measures in GROUPED_REPORTS.values()
        for name, sql in measures.items()
    }
    labelled = with_temp_quartile(_with_labels(games, strong_mph), temp_bins)
    grouped = labelled.groupingSets(
        [["segment", group_col] for group_col in group_cols], "segment", *group_cols
    )
    aggregated = checkpoint(grouped.agg(*_build_agg_exprs(all_measures)))
    reports = {
        name: aggregated.filter(f"{group_col} IS NOT NULL").select(
            "segment", group_col, *measures
        )
        for name, (group_col, measures) in GROUPED_REPORTS.items()
    }
    return reports | {"correlation_matrix": compute_correlations(games)}


def unpivot_report(name: str, report: DataFrame) -> DataFrame:
    """Unpivot a standard report to one row per segment, group and measure."""
    _, group_col, *measures = report.columns
    id_exprs = ["segment", f"'{name}' AS report", f"string({group_col}) AS group_label"]
    if name == "correlation_matrix":
        return report.selectExpr(
            *id_exprs, "variable_b AS measure", "correlation AS measure_value"
        )
    measures_sql = ", ".join(f"'{measure}', double({measure})" for measure in measures)
    return report.selectExpr(
        *id_exprs, f"stack({len(measures)}, {measures_sql}) AS (measure, measure_value)"
    )


def build_wind_summary(games: DataFrame) -> DataFrame:
    """Return the `summarize_by_wind` measures plus the game count and the Over rate among games with a line."""
    return _summarize(games, "wind_category", WIND_SUMMARY_MEASURES)


def compute_wind_sensitivity(
    games: DataFrame, rule_sets: Mapping[str, Rules]
) -> DataFrame:
    """Compute `build_wind_summary` per rule set, counting games that are new or changed relative to the first set.

    `games` has up to two rows per event: one matched with `nearest_start` and one without.
    """

    def build_variant(name: str, rules: Rules) -> Column:
        direction_col = "circular_dir" if rules.circular_wind else "wind_dir"
        category = wind_category(
            "wind_speed_mph", direction_col, "compass_bearing", rules.require_bearing
        )
        is_applicable = F.col("nearest_start") == rules.nearest_start
        return F.struct(
            F.lit(name).alias("rule_set"),
            F.when(is_applicable, category).alias("wind_category"),
        )

    variants = F.inline(
        F.array(*(build_variant(name, rules) for name, rules in rule_sets.items()))
    )
    exploded = games.select(
        "event_id", "segment", "differential", "outcome", "binary_outcome", variants
    )
    current = F.struct("segment", "wind_category", "differential")
    baseline = F.max(F.when(F.col("rule_set") == next(iter(rule_sets)), current)).over(
        Window.partitionBy("event_id")
    )
    compared = exploded.filter("wind_category IS NOT NULL").withColumn(
        "changed", ~current.eqNullSafe(baseline)
    )
    measures = WIND_SUMMARY_MEASURES | {"changed_games": "count_if(changed)"}
    return _summarize(compared, "wind_category", measures, "rule_set").selectExpr(
        "rule_set", "* EXCEPT (rule_set)"
    )


def compare_wind_averaging(games: DataFrame) -> DataFrame:
    """Compare wind categories derived from the arithmetic and circular means of wind direction."""
    compared = games.filter(
        "wind_vector IS NOT NULL AND circular_dir IS NOT NULL"
    ).select(
        "segment",
        F.expr("wind_category AS plain_category"),
        wind_category("wind_speed_mph", "circular_dir", "compass_bearing").alias(
            "circular_category"
        ),
        angular_distance("wind_dir", "circular_dir").alias("gap"),
    )
    return compared.groupBy("segment", "plain_category", "circular_category").agg(
        F.expr("count(*) AS games"),
        F.expr("avg(gap) AS mean_gap"),
        F.expr("max(gap) AS max_gap"),
    )


def build_payout_cube(games: DataFrame) -> DataFrame:
    """Build a cube of Over rates and mean payouts by segment, season, wind and precipitation."""
    labelled = games.filter("outcome IS NOT NULL").withColumns(
        {
            "season": F.expr("string(year(commence_time))"),
            "wind_category": F.expr("coalesce(wind_category, 'Unknown')"),
            "precip_flag": precip_flag("precipitation"),
        }
    )
    # Pre-aggregate at the finest grain so the cube does not expand every game into 16 rows.
    pre_aggregated = labelled.groupBy(*CUBE_DIMENSIONS).agg(
        F.expr("count(*) AS games"),
        F.expr("count_if(outcome = 'Push') AS pushes"),
        F.expr("count_if(outcome = 'Over') AS overs"),
        F.expr("sum(over_payout) AS over_paid"),
        F.expr("sum(under_payout) AS under_paid"),
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        F.expr("sum(games) AS games"),
        F.expr("sum(pushes) AS pushes"),
        F.expr("try_divide(sum(overs), sum(games - pushes)) AS decided_over_rate"),
        F.expr("sum(over_paid) / sum(games) AS mean_over_payout"),
        F.expr("sum(under_paid) / sum(games) AS mean_under_payout"),
    )
    return cube.fillna("ALL", CUBE_DIMENSIONS)


def fit_stadium_regressions(games: DataFrame) -> DataFrame:
    """Fit per-stadium OLS regressions of the differential on each of temperature, precipitation and wind."""
    points = games.unpivot(
        ["stadium_id", "differential"], SLOPE_VARIABLES, "variable_name", "value"
    )
    fits = fit_linear_regressions(
        points, ["stadium_id", "variable_name"], "value", "differential"
    )
    coefficients = {
        name: zero_if_tiny(name) for name in ("slope", "intercept", "correlation")
    }
    return fits.withColumnRenamed("points", "games").withColumns(coefficients)


def estimate_quartiles(games: DataFrame) -> DataFrame:
    """Compute each weather column's count, min, max and approximate quartiles in a single pass."""
    unpivoted = games.unpivot(
        "segment", list(WEATHER_COLUMNS), "variable_name", "value"
    )
    stats = (
        unpivoted.filter("value IS NOT NULL")
        .groupBy("segment", "variable_name")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("min(value) AS min_value"),
            F.expr(
                f"percentile_approx(value, array{QUARTILES}, {SKETCH_ACCURACY}) AS edges"
            ),
            F.expr("max(value) AS max_value"),
        )
    )
    quartile_exprs = [
        f"edges[{i}] AS q{round(100 * probability)}"
        for i, probability in enumerate(QUARTILES)
    ]
    return stats.selectExpr(
        "segment",
        "variable_name",
        "value_count",
        "min_value",
        *quartile_exprs,
        "max_value",
    )


def _with_labels(games: DataFrame, strong_mph: float = STRONG_WIND_MPH) -> DataFrame:
    strength = wind_strength("wind_category", "wind_speed_mph", strong_mph)
    return games.withColumns(
        {"wind_strength": strength, "precip_flag": precip_flag("precipitation")}
    )


def _summarize(
    games: DataFrame, group_col: str, measures: Mapping[str, str], *keys: str
) -> DataFrame:
    return (
        games.filter(f"{group_col} IS NOT NULL")
        .groupBy("segment", *keys, group_col)
        .agg(*_build_agg_exprs(measures))
    )


def _build_agg_exprs(measures: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in measures.items()]
