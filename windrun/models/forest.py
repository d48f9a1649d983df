"""Random forest classifiers for Over/Under picks."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrun.functions.betting import STAKE
from windrun.functions.names import quoted
from windrun.models.binned_forest import BinnedForest, grow_forests
from windrun.models.encoding import Encoding, fit_encodings
from windrun.models.features import PICK_CATEGORIES, PICK_NUMERIC
from windrun.models.layout import repartition_for_training
from windrun.operators.bounded import (
    MAX_GROUPS,
    broadcast_bounded,
    collect_bounded,
    create_local_table,
)
from windrun.operators.columns import union_all
from windrun.operators.splits import SEED
from windrun.parallel import map_concurrently
from windrun.sources.versions import get_latest_version, new_version
from windrun.workspace import get_app_checkpoint_dir

FOREST_SETTINGS = {
    "numTrees": 100,
    "seed": SEED,
    "featureSubsetStrategy": "sqrt",
    "cacheNodeIds": True,
}
MODEL_INPUT_COLUMNS = ("event_id", "label", *PICK_NUMERIC, *PICK_CATEGORIES)
# Train with MLlib up to this row count. Larger inputs use `binned_forest`, which is much faster per row.
MAX_MLLIB_ROWS = 100_000


class TreeParams(NamedTuple):
    """Tree hyperparameters: maximum depth (MLlib allows up to 30) and minimum rows per leaf.

    Single games are noisy, so the defaults keep leaves large enough for their Over rate to estimate a probability.
    `tuning` compares hyperparameters on held-out games.
    """

    max_depth: int = 6
    min_leaf: int = 10


DEFAULT_TREE_PARAMS = TreeParams()


@dataclass(frozen=True)
class Forest:
    """A trained random forest and its fitted feature encoding."""

    encoding: Encoding
    trees: RandomForestClassificationModel | BinnedForest

    @classmethod
    def fit(
        cls, df: DataFrame, row_count: int, encoding: Encoding, params: TreeParams
    ) -> "Forest":
        """Train a forest on all input rows."""
        return cls.fit_shapes(df, row_count, encoding, [params])[params]

    @classmethod
    def fit_shapes(
        cls,
        df: DataFrame,
        row_count: int,
        encoding: Encoding,
        shapes: Sequence[TreeParams],
    ) -> dict[TreeParams, "Forest"]:
        """Train one forest per hyperparameter set in `shapes`, each on all input rows."""
        if row_count > MAX_MLLIB_ROWS:
            binned_forests = grow_forests(
                df, row_count, encoding, shapes, FOREST_SETTINGS
            )
            return {
                params: cls(encoding, trees)
                for params, trees in zip(shapes, binned_forests)
            }
        return map_concurrently(
            df.sparkSession, partial(cls._fit_by_mllib, df, row_count, encoding), shapes
        )

    @classmethod
    def _fit_by_mllib(
        cls, df: DataFrame, row_count: int, encoding: Encoding, params: TreeParams
    ) -> "Forest":
        # MLlib uses the checkpoint directory for the node IDs of deep trees.
        get_app_checkpoint_dir(df.sparkSession)
        vectors = encoding.vectorize(
            repartition_for_training(
                df.select(*MODEL_INPUT_COLUMNS), "event_id", row_count
            )
        )
        rf = RandomForestClassifier(
            maxDepth=params.max_depth,
            minInstancesPerNode=params.min_leaf,
            **FOREST_SETTINGS,
        )
        # Copying drops the training summary, which references the session and cannot be serialized to tasks.
        return cls(encoding, rf.fit(_with_binary_label_metadata(vectors)).copy())

    @property
    def model(self) -> RandomForestClassificationModel:
        """The forest as an MLlib model."""
        return self.trees.model if isinstance(self.trees, BinnedForest) else self.trees

    @property
    def shape(self) -> TreeParams:
        """The tree hyperparameters used in training."""
        return TreeParams(self.model.getMaxDepth(), self.model.getMinInstancesPerNode())

    def pipeline(self) -> PipelineModel:
        """Combine the fitted encoding and the forest into a pipeline that accepts raw pick features."""
        return PipelineModel([*self.encoding.stages(), self.model])

    def score(self, df: DataFrame) -> DataFrame:
        """Add `p_over`, leaving the input columns unchanged."""
        if isinstance(self.trees, BinnedForest):
            return df.withColumn(
                "p_over", self.trees.probability(self.encoding.inputs())
            )
        scored = self.pipeline().transform(df)
        return scored.select(
            *map(quoted, df.columns), vector_to_array("probability")[1].alias("p_over")
        )

    def ranked_importances(self) -> list[tuple[str, float]]:
        """Return each feature with its impurity-based importance, in descending order of importance."""
        importances = self.model.featureImportances.toArray().tolist()
        return sorted(
            zip(self.encoding.feature_names, importances),
            key=lambda pair: (-pair[1], pair[0]),
        )


def fit_pick_encodings(
    games: DataFrame, group_col: str, removed: Collection[str] = ()
) -> dict[Any, Encoding]:
    """Fit per-group medians and levels for the pick features, excluding those in `removed`."""
    encodings = fit_encodings(games, PICK_NUMERIC, PICK_CATEGORIES, group_col)
    return {
        group: encoding.without_first_levels().without(removed)
        for group, encoding in encodings.items()
    }


def train_forests(
    games: DataFrame,
    group_col: str,
    removed: Collection[str] = (),
    params: TreeParams = DEFAULT_TREE_PARAMS,
) -> dict[Any, Forest]:
    """Train one forest per group that has both train and test rows, using only its train rows."""
    group_counts = games.groupBy(group_col).agg(
        F.expr("count_if(split = 'train') AS train_rows"),
        F.expr("count(*) AS all_rows"),
    )
    eligible_groups = group_counts.filter("train_rows BETWEEN 1 AND all_rows - 1").drop(
        "all_rows"
    )
    train_counts = dict(collect_bounded(eligible_groups, MAX_GROUPS, "forests"))
    train_df = games.filter("split = 'train'")
    encodings = fit_pick_encodings(train_df, group_col, removed)

    def fit_group(group: Any) -> Forest:
        return Forest.fit(
            train_df.filter(F.col(group_col) == group),
            train_counts[group],
            encodings[group],
            params,
        )

    return map_concurrently(games.sparkSession, fit_group, sorted(train_counts))


def score_games(
    games: DataFrame, forests: Mapping[Any, Forest], group_col: str
) -> DataFrame:
    """Add `p_over` and `pick` using each group's forest; both are null for groups without one."""
    scored = [
        forest.score(games.filter(F.col(group_col) == group))
        for group, forest in forests.items()
    ]
    unscored = games.filter(~F.col(group_col).isin(list(forests))).selectExpr(
        "*", "double(NULL) AS p_over"
    )
    pick_sql = (
        "CASE WHEN p_over > 0.5 THEN 'Over' WHEN p_over <= 0.5 THEN 'Under' END AS pick"
    )
    return union_all([*scored, unscored]).selectExpr("*", pick_sql)


def evaluate_picks(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute accuracy, Brier score and betting profit, plus a baseline that predicts the training majority class."""
    is_train = "split = 'train'"
    is_test = "split = 'test'"
    is_bet = f"{is_test} AND over_odds IS NOT NULL AND under_odds IS NOT NULL"
    bet_profit = (
        f"{STAKE} * IF(is_right, IF(pick = 'Over', over_odds, under_odds) - 1, -1)"
    )
    evaluated = scored.selectExpr("*", "int(pick = 'Over') = label AS is_right")
    totals = evaluated.groupBy(*keys).agg(
        F.expr(f"count_if({is_train}) AS train_games"),
        F.expr(f"count_if({is_test}) AS test_games"),
        F.expr(
            f"int(2 * count_if({is_train} AND label = 1) > count_if({is_train})) AS majority_label"
        ),
        F.expr(f"count_if({is_test} AND label = 1) AS test_overs"),
        F.expr(f"avg(int(is_right)) FILTER (WHERE {is_train}) AS train_accuracy"),
        F.expr(f"avg(int(is_right)) FILTER (WHERE {is_test}) AS test_accuracy"),
        F.expr(f"avg(pow(p_over - label, 2)) FILTER (WHERE {is_test}) AS brier"),
        F.expr(f"avg(p_over) FILTER (WHERE {is_test}) AS mean_p_over"),
        F.expr(f"count_if({is_bet}) AS bets"),
        F.expr(f"sum(IF({is_bet}, {bet_profit}, 0)) AS profit"),
    )
    baseline_correct = "IF(majority_label = 1, test_overs, test_games - test_overs)"
    return totals.filter("test_accuracy IS NOT NULL").selectExpr(
        "* EXCEPT (test_overs)", f"{baseline_correct} / test_games AS baseline_accuracy"
    )


def walk_forward_folds(games: DataFrame) -> DataFrame:
    """Emit each game as a test row for its own `season` and a train row for each later season in its segment.

    `fold` identifies the segment and test season.
    """
    games_with_year = games.selectExpr("*", "year(commence_time) AS played_in")
    seasons = games_with_year.groupBy("segment").agg(
        F.expr("collect_set(played_in) AS seasons")
    )
    return (
        games_with_year.join(
            broadcast_bounded(seasons, MAX_GROUPS, "segments"), "segment"
        )
        .selectExpr("* EXCEPT (seasons)", "explode(seasons) AS season")
        .filter("played_in <= season")
        .selectExpr(
            "* EXCEPT (played_in)",
            "IF(played_in = season, 'test', 'train') AS split",
            "concat(segment, ' ', season) AS fold",
        )
    )


def build_importance_table(
    spark: SparkSession, forests: Mapping[str, Forest]
) -> DataFrame:
    """Return each segment's features, ranked from 1 by descending importance."""
    rows = [
        (segment, feature, importance, rank)
        for segment, forest in forests.items()
        for rank, (feature, importance) in enumerate(
            forest.ranked_importances(), start=1
        )
    ]
    return create_local_table(
        spark,
        rows,
        "segment string, feature string, importance double, importance_rank int",
    )


def save_forests(
    spark: SparkSession, forests: Mapping[str, Forest], model_dir: str
) -> None:
    """Save each segment's `pipeline`, replacing earlier versions. Spark can load them without this library."""
    metadata = {
        segment: {
            "features": forest.encoding.feature_names,
            "encoding": asdict(forest.encoding),
        }
        | forest.shape._asdict()
        for segment, forest in forests.items()
    }
    with new_version(spark, f"{model_dir}/forests", metadata) as version_dir:

        def save_segment(segment: str) -> None:
            forests[segment].pipeline().write().overwrite().save(
                f"{version_dir}/{segment}"
            )

        map_concurrently(spark, save_segment, forests)


def load_forests(spark: SparkSession, model_dir: str) -> dict[str, Forest] | None:
    """Load the latest saved forests from `model_dir`, or return None if there are none."""
    version = get_latest_version(spark, f"{model_dir}/forests")
    if version is None:
        return None

    def load_segment(segment: str) -> Forest:
        model = PipelineModel.load(f"{version.folder}/{segment}").stages[-1]
        return Forest(Encoding(**version.details[segment]["encoding"]), model)

    return map_concurrently(spark, load_segment, version.details)


def _with_binary_label_metadata(vectors: DataFrame) -> DataFrame:
    """Declare two label classes so that a group with only Unders still yields an Over probability."""
    return vectors.select("features", F.expr("double(label) AS label")).withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
