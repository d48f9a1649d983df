"""Imputation, scaling and one-hot encoding, fitted on one DataFrame and applicable to any other.

MLlib's built-in stages differ in ways that matter here: `Imputer` uses an approximate median,
`StandardScaler` uses the sample standard deviation, and none of them fits multiple groups in one pass.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrun.functions.names import join_quoted_names, quoted
from windrun.operators.bounded import broadcast_rows, collect_bounded
from windrun.operators.quantiles import Summary, exact_quantiles, summarize
from windrun.parallel import run_concurrently

MAX_LEVELS = 100_000


@dataclass(frozen=True)
class Encoding:
    """Fitted preprocessing parameters that convert rows into model input.

    `fills` holds each numeric feature's imputation value, `scales` its mean and standard deviation if it is
    standardized, and `levels` each categorical column's one-hot encoded values, in code point order.
    """

    fills: dict[str, float]
    levels: dict[str, list[str]]
    scales: dict[str, Sequence[float]] = field(default_factory=dict)

    @property
    def indicator_names(self) -> list[str]:
        """The indicator name, `<category>_<level>`, of every level."""
        return [
            f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels
        ]

    @property
    def feature_names(self) -> list[str]:
        """All feature names, in feature vector order."""
        return [*self.fills, *self.indicator_names]

    def without(self, features: Collection[str]) -> "Encoding":
        """Return a copy without the given numeric features and indicators."""
        fills = {
            name: fill for name, fill in self.fills.items() if name not in features
        }
        levels = {
            name: [level for level in known_levels if f"{name}_{level}" not in features]
            for name, known_levels in self.levels.items()
        }
        return replace(self, fills=fills, levels=levels)

    def without_first_levels(self) -> "Encoding":
        """Return a copy that drops each category's first level, making it the all-zero reference level."""
        return replace(
            self,
            levels={
                name: known_levels[1:] for name, known_levels in self.levels.items()
            },
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Impute and scale the numeric features."""
        return df.withColumns(
            {name: F.expr(expr) for name, expr in self._numeric_values().items()}
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply `scale` and add `indicators`, an array of each row's active indicator names.

        Each category's levels are joined as a lookup table, so the query plan does not grow with cardinality.
        """
        encoded = self.scale(df)
        temp_cols = [f"_{name}_indicator" for name in self.levels]
        for temp_col, (name, known_levels) in zip(temp_cols, self.levels.items()):
            lookup_rows = [(level, f"{name}_{level}") for level in known_levels]
            vocabulary = broadcast_rows(
                df.sparkSession, lookup_rows, f"_level string, {temp_col} string"
            )
            encoded = encoded.join(
                vocabulary, F.expr(f"string({name}) = _level"), "left"
            ).drop("_level")
        return encoded.withColumn(
            "indicators", F.expr(_non_null_array_sql(temp_cols))
        ).drop(*temp_cols)

    def indicator_columns(self) -> list[Column]:
        """Return one 0/1 column per level, for tables read by external tools."""
        return [
            F.expr(
                f"int(string({name}) <=> {_string_literal(level)}) AS {quoted(col_name)}"
            )
            for col_name, (name, level) in self._stored_labels().items()
        ]

    def stored_indicators(self) -> Column:
        """Rebuild the `indicators` array produced by `apply` from stored `indicator_columns`."""
        col_names = self._stored_labels()
        names_sql = f"CAST(array({', '.join(map(_string_literal, self.indicator_names))}) AS array<string>)"
        flags_sql = f"CAST(array({join_quoted_names(col_names)}) AS array<int>)"
        active_sql = f"zip_with({names_sql}, {flags_sql}, (name, flag) -> IF(flag = 1, name, NULL))"
        return F.expr(f"array_compact({active_sql}) AS indicators")

    def inputs(self) -> list[Column]:
        """Return the imputed and scaled numeric columns, followed by the categorical columns as strings."""
        exprs = self._numeric_values() | {
            name: f"string({name})" for name in self.levels
        }
        return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Apply `scale` and add the `features` vector, in `feature_names` order."""
        vectors = PipelineModel(self.stages()).transform(df)
        return self.scale(vectors.select(*map(quoted, df.columns), "features"))

    def stages(self) -> list[Transformer]:
        """Return built-in MLlib stages that add `features`, so a saved pipeline does not depend on this library."""
        inputs = {
            f"_{name}_input": expr for name, expr in self._numeric_values().items()
        }
        levels_sql = _non_null_array_sql(
            [f"concat('{name}_', {name})" for name in self.levels]
        )
        projection = ", ".join(
            f"{expr} AS {name}"
            for name, expr in (inputs | {"_levels": levels_sql}).items()
        )
        stages = [SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__")]
        input_cols = list(inputs)
        if self.indicator_names:
            stages.append(
                CountVectorizerModel.from_vocabulary(
                    self.indicator_names, "_levels", "_indicators"
                )
            )
            input_cols.append("_indicators")
        return [*stages, VectorAssembler(inputCols=input_cols, outputCol="features")]

    def _numeric_values(self) -> dict[str, str]:
        exprs = {
            name: f"coalesce(double({name}), {_double_literal(fill)})"
            for name, fill in self.fills.items()
        }
        for name in exprs.keys() & self.scales.keys():
            mean, stddev = map(_double_literal, self.scales[name])
            exprs[name] = f"({exprs[name]} - {mean}) / {stddev}"
        return exprs

    def _stored_labels(self) -> dict[str, tuple[str, str]]:
        """Map stored column names to (category, level), appending `_` to resolve case-insensitive collisions."""
        columns, used_names = {}, set()
        for name, known_levels in self.levels.items():
            for level in known_levels:
                col_name = f"{name}_{level}"
                while col_name.lower() in used_names:
                    col_name += "_"
                used_names.add(col_name.lower())
                columns[col_name] = name, level
        return columns


def fit_encodings(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    group_col: str | None = None,
) -> dict[Any, Encoding]:
    """Fit exact medians (0 if all null) and levels per group. Without `group_col`, the group key is None."""
    medians, levels = run_concurrently(
        df.sparkSession,
        lambda: exact_quantiles(df, numeric_cols, [0.5], group_col),
        lambda: fit_levels(df, categorical_cols, group_col),
    )
    return {
        group: Encoding(
            {name: medians.get((group, name), [0.0])[0] for name in numeric_cols},
            group_levels,
        )
        for group, group_levels in levels.items()
    }


def fit_levels(
    df: DataFrame, categorical_cols: Sequence[str], group_col: str | None = None
) -> dict[Any, dict[str, list[str]]]:
    """Collect each categorical column's distinct non-null values per group, as strings in code point order."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in categorical_cols)
    unpivoted = df.selectExpr(
        f"{group_col or 'CAST(NULL AS int)'} AS group",
        f"stack({len(categorical_cols)}, {stack_args}) AS (name, level)",
    )
    levels_by_group = defaultdict(lambda: {name: set() for name in categorical_cols})
    for group, name, level in collect_bounded(
        unpivoted.distinct(), MAX_LEVELS, "category levels"
    ):
        levels_by_group[group][name].add(level)
    return {
        group: {name: sorted(levels - {None}) for name, levels in group_levels.items()}
        for group, group_levels in levels_by_group.items()
    }


def fit_standardized(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    fit_on: str = "true",
) -> Encoding:
    """Fit medians, and post-imputation means and population standard deviations, on rows matching `fit_on`.

    Constant features are divided by 1. Levels are fitted on all rows so that every split
    has the same columns.
    """
    summaries, levels = run_concurrently(
        df.sparkSession,
        lambda: summarize(df.filter(fit_on), numeric_cols, [0.5]),
        lambda: fit_levels(df, categorical_cols),
    )
    stats = {
        name: summaries.get((None, name), Summary([0.0], 0, 0, 0.0, 0.0, True))
        for name in numeric_cols
    }
    fills = {name: summary.quantiles[0] for name, summary in stats.items()}
    return Encoding(
        fills,
        levels.get(None, {}),
        {
            name: _imputed_mean_and_stddev(stats[name], fills[name])
            for name in numeric_cols
        },
    )


def empty_encoding(numeric_cols: Sequence[str]) -> Encoding:
    """Return an encoding that imputes 0 and has no categorical levels."""
    return Encoding(dict.fromkeys(numeric_cols, 0.0), {})


def _imputed_mean_and_stddev(summary: Summary, fill: float) -> list[float]:
    """Compute a feature's post-imputation mean and standard deviation without another pass over the data."""
    if summary.constant:
        return [fill, 1.0]
    row_count = summary.total + summary.missing
    delta = fill - summary.mean
    sum_squares = (
        summary.squares + delta * delta * summary.total * summary.missing / row_count
    )
    return [
        summary.mean + delta * summary.missing / row_count,
        (sum_squares / row_count) ** 0.5,
    ]


def _non_null_array_sql(exprs: Sequence[str]) -> str:
    return f"array_compact(CAST(array({', '.join(exprs)}) AS array<string>))"


def _double_literal(value: float) -> str:
    return f"double('{value!r}')"


def _string_literal(value: str) -> str:
    """Return SQL for a string value, hex-encoded so that quotes, backslashes and `${...}` are not interpreted."""
    return f"string(X'{value.encode().hex()}')"
