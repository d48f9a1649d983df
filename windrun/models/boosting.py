"""Gradient-boosted trees for total runs, with patience-based early stopping.

MLlib stops at the first tree that fails to improve. To allow several rounds without improvement, trees are
trained in stages, each on the residuals of the previous ones, and the learning curve is checked between stages.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.models.encoding import Encoding
from windrun.models.layout import repartition_for_training
from windrun.operators.bounded import create_local_table
from windrun.operators.splits import SEED, is_sampled
from windrun.sources.versions import get_latest_version, new_version
from windrun.workspace import cached, get_app_checkpoint_dir

MAX_ROUNDS = 100
EARLY_STOPPING_ROUNDS = 5
VALIDATION_FRACTION = 0.2
# Must differ from the test split's seed, under which every training row has a high sampling value.
VALIDATION_SEED = SEED + 1
ROUNDS_PER_LEG = 20


class BoostingParams(NamedTuple):
    """Boosting hyperparameters: maximum tree depth, minimum rows per leaf and learning rate.

    Weather and stadium effects are close to additive: on held-out games, deeper trees with a lower learning rate
    are no better than these defaults.
    """

    max_depth: int = 2
    min_leaf: int = 20
    step: float = 0.5

    def fit(self, rows: DataFrame, rounds: int) -> GBTRegressionModel:
        """Fit a GBT regressor on the `features` and `label` columns."""
        params = {
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf,
            "stepSize": self.step,
        }
        return GBTRegressor(
            maxIter=rounds, seed=SEED, lossType="squared", **params
        ).fit(rows)


DEFAULT_BOOSTING_PARAMS = BoostingParams()


@dataclass(frozen=True)
class RunsModel:
    """A GBT model truncated at the best boosting round, with each round's training and validation error.

    If there are too few rows for a validation split, the model has no trees and predicts `train_mean`.
    """

    encoding: Encoding
    trees: GBTRegressionModel | None
    train_mean: float
    curve: Sequence[Sequence[float]]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a `predicted_runs` column. The input must have the `features` column produced by the encoding."""
        if self.trees is None:
            return rows.withColumn("predicted_runs", F.lit(self.train_mean))
        return self.trees.transform(rows).withColumnRenamed(
            "prediction", "predicted_runs"
        )

    def curve_table(self, spark: SparkSession) -> DataFrame:
        """Return the learning curve with one row per boosting round."""
        best_round = find_best_round(self.curve)
        rows = [
            (round_no, *errors, round_no == best_round)
            for round_no, errors in enumerate(self.curve, start=1)
        ]
        schema = (
            "round_no int, train_mse double, validation_mse double, is_best boolean"
        )
        return create_local_table(spark, rows, schema)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version that supersedes any previous one."""
        metadata = {
            "encoding": asdict(self.encoding),
            "train_mean": self.train_mean,
            "curve": self.curve,
        }
        with new_version(spark, f"{model_dir}/runs_model", metadata) as version_dir:
            if self.trees is not None:
                self.trees.write().overwrite().save(f"{version_dir}/trees")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RunsModel | None":
        """Load the latest model version from `model_dir`, or return None if none has been saved."""
        version = get_latest_version(spark, f"{model_dir}/runs_model")
        if version is None:
            return None
        _, version_dir, metadata = version
        trees = (
            GBTRegressionModel.load(f"{version_dir}/trees")
            if metadata["curve"]
            else None
        )
        return cls(
            Encoding(**metadata["encoding"]),
            trees,
            metadata["train_mean"],
            metadata["curve"],
        )


def find_best_round(curve: Sequence[Sequence[float]]) -> int:
    """Return the earliest round (1-based) with the lowest validation error, or 0 for an empty curve."""
    errors = [validation_error for _, validation_error in curve]
    return errors.index(min(errors)) + 1 if errors else 0


def find_stopping_round(
    curve: Sequence[Sequence[float]], patience: int, max_rounds: int
) -> int | None:
    """Return the round at which training should stop, or None if it has not been reached yet."""
    for round_no in range(1, len(curve) + 1):
        if (
            round_no == max_rounds
            or round_no - find_best_round(curve[:round_no]) == patience
        ):
            return round_no
    return None


def train_runs_model(
    train_df: DataFrame,
    encoding: Encoding,
    params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    max_rounds: int = MAX_ROUNDS,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> RunsModel:
    """Train a model to predict `total_runs` from `features`, holding out 20% of `event_id`s for early stopping."""
    # MLlib checkpoints its boosting state to this directory, so losing an executor never recomputes all trees.
    get_app_checkpoint_dir(train_df.sparkSession)
    held_out = is_sampled("event_id", VALIDATION_FRACTION, VALIDATION_SEED).alias(
        "held_out"
    )
    rows = train_df.select(
        "event_id", "features", F.expr("double(total_runs) AS runs"), held_out
    )
    row_count, validation_count, mean_runs = rows.selectExpr(
        "count(*)", "count_if(held_out)", "avg(runs)"
    ).first()
    if validation_count in (0, row_count):
        return RunsModel(encoding, None, mean_runs or 0.0, [])

    stages: list[GBTRegressionModel] = []
    curve: list[Sequence[float]] = []
    with cached(
        repartition_for_training(rows, "event_id", row_count).drop("event_id")
    ) as rows:
        while (end := find_stopping_round(curve, patience, max_rounds)) is None:
            model = RunsModel(
                encoding,
                _build_truncated_model(stages, len(curve)) if stages else None,
                0.0,
                curve,
            )
            residuals = model.predict(rows).selectExpr(
                "features", "held_out", "runs - predicted_runs AS label"
            )
            with cached(residuals) as cached_residuals:
                splits = cached_residuals.filter(
                    "NOT held_out"
                ), cached_residuals.filter("held_out")
                stages.append(
                    params.fit(splits[0], min(ROUNDS_PER_LEG, max_rounds - len(curve)))
                )
                curve += zip(
                    *(
                        stages[-1].evaluateEachIteration(split, "squared")
                        for split in splits
                    )
                )
    return RunsModel(
        encoding,
        _build_truncated_model(stages, find_best_round(curve[:end])),
        mean_runs,
        curve[:end],
    )


def _build_truncated_model(
    stages: Sequence[GBTRegressionModel], count: int
) -> GBTRegressionModel:
    """Build one model from the first `count` trees across stages. MLlib exposes this constructor only on the JVM."""
    gateway = SparkSession.active().sparkContext._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(regression.DecisionTreeRegressionModel, count)
    weights = gateway.new_array(gateway.jvm.double, count)
    trees[:] = [tree for stage in stages for tree in stage._java_obj.trees()][:count]
    weights[:] = [weight for stage in stages for weight in stage.treeWeights][:count]
    return GBTRegressionModel(
        regression.GBTRegressionModel(stages[0].uid, trees, weights)
    )
