"""Training and scoring for decision tree and random forest price models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from dwellmark.functions.sql import assign, named_columns, quote
from dwellmark.ml.dataset import FEATURES, LABEL, SEED
from dwellmark.ml.encoding import encoder, fit_indexer
from dwellmark.parallel import MAX_CONCURRENT_JOBS, run_concurrently
from dwellmark.reports import create_report_df
from dwellmark.storage.workspace import checkpoint

FOREST, TREE = "random_forest", "decision_tree"

# Bins for candidate splits per numeric feature. Increased when a feature has more categories than this.
MIN_BINS = 53
# Each task builds and shuffles a histogram per active node, so a few large tasks outperform many small ones.
# Spark seeds bootstrap sampling per partition, so the partition count depends on the data, never the cluster.
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 2_000_000
_FEW_TASKS = 8
# Each concurrent fit caches its own binned copy of the examples, along with their current node IDs.
_EXAMPLES_AT_ONCE = 12_000_000
_LEAST_FITS_AT_ONCE = 2
# Fold assigned to zero-weight padding examples. It is never held out.
PADDING_FOLD = -1


class Candidate(NamedTuple):
    """A model family and its hyperparameters."""

    model: str
    num_trees: int
    max_depth: int


SMALL_FOREST = Candidate(FOREST, 10, 5)
LARGE_FOREST = Candidate(FOREST, 20, 10)
SHALLOW_TREE = Candidate(TREE, 1, 5)
DEEP_TREE = Candidate(TREE, 1, 10)


@dataclass(frozen=True)
class PriceModel:
    """A fitted regressor with its category indexes, training row count and mean training price."""

    stages: PipelineModel
    candidate: Candidate
    train_rows: int
    mean_price: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``scored`` flag and a ``prediction``, which is null if any feature is null."""
        is_complete = " AND ".join(f"isnotnull({name})" for name in FEATURES)
        return self.stages.transform(df).selectExpr(
            *map(quote, df.columns),
            f"{is_complete} AS scored",
            f"if({is_complete}, prediction, NULL) AS prediction",
        )

    def importances(self) -> list[float]:
        """Return feature importances in vector order, as shares of the reduction in squared error."""
        return self.stages.stages[-1].featureImportances.toArray().tolist()


@dataclass(frozen=True)
class TrainingSet:
    """Training data prepared once and reused across fits.

    Rows with the same features, price and fold are deduplicated into one example with a ``weight``.
    Most snapshots of a listing are identical, so each pass reads several times fewer rows, and
    bootstrap sampling correctly treats the duplicates as a single observation.
    Examples are stored in an order that depends only on their values, which makes fits reproducible.
    """

    examples: DataFrame
    indexer: StringIndexerModel
    bins: int
    n_rows: int
    mean_price: float

    @classmethod
    def of(cls, train_df: DataFrame) -> "TrainingSet":
        """Prepare complete feature rows. Their ``fold`` is kept if they have one."""
        (examples_df, n_rows, mean_price), indexer = run_concurrently(
            train_df.sparkSession,
            lambda: _weighted_examples(train_df),
            lambda: fit_indexer(train_df),
        )
        bins = max(MIN_BINS, *(len(labels) + 1 for labels in indexer.labelsArray))
        # Spark needs at least as many examples as a feature has categories. Zero-weight padding affects no sums.
        template_df = create_report_df(
            train_df.sparkSession,
            [examples_df.first().asDict()],
            examples_df.schema.toDDL(),
        )
        padding_df = assign(
            template_df,
            fold=str(PADDING_FOLD),
            weight=f"explode(array_repeat(0D, {bins}))",
        )
        return cls(
            examples_df.union(padding_df.select(examples_df.columns)),
            indexer,
            bins,
            n_rows,
            mean_price,
        )

    def fit(
        self, candidate: Candidate, features: Sequence[str] = FEATURES
    ) -> PriceModel:
        """Fit a candidate on the full training set."""
        feature_encoder = encoder(self.indexer, features)
        regressor = self.fit_vectors(
            candidate, feature_encoder.transform(self.examples)
        )
        pipeline_model = PipelineModel([*feature_encoder.stages, regressor])
        return PriceModel(pipeline_model, candidate, self.n_rows, self.mean_price)

    def fit_vectors(self, candidate: Candidate, vectors_df: DataFrame) -> Transformer:
        """Fit only the regressor, on some or all of the encoded examples."""
        params = {
            "labelCol": LABEL,
            "weightCol": "weight",
            "maxDepth": candidate.max_depth,
            "maxBins": self.bins,
            "minWeightFractionPerNode": 0.1 / self.n_rows,
            "seed": SEED,
            # Cache each example's node ID to avoid traversing the tree from the root at every level.
            "cacheNodeIds": True,
            "checkpointInterval": -1,
        }
        if candidate.model == FOREST:
            return RandomForestRegressor(numTrees=candidate.num_trees, **params).fit(
                vectors_df
            )
        return DecisionTreeRegressor(**params).fit(vectors_df)


def max_concurrent_fits(n_examples: int) -> int:
    """Return how many fits of up to ``n_examples`` each should run concurrently so their caches fit in memory."""
    return min(
        max(_EXAMPLES_AT_ONCE // max(n_examples, 1), _LEAST_FITS_AT_ONCE),
        MAX_CONCURRENT_JOBS,
    )


def _weighted_examples(train_df: DataFrame) -> tuple[DataFrame, int, float]:
    """Return the checkpointed weighted examples, the row count before deduplication, and the mean price."""
    columns = [name for name in (*FEATURES, LABEL, "fold") if name in train_df.columns]
    hash_expr = f"xxhash64({', '.join(columns)})"
    stats_df = train_df.selectExpr(
        "count(*)", f"approx_count_distinct({hash_expr})", f"avg({LABEL})"
    )
    n_rows, n_examples, mean_price = stats_df.first()
    if not n_rows:
        raise ValueError("there are no complete feature rows to fit on")
    target_parallelism = min(n_examples // _MIN_ROWS_PER_TASK, _FEW_TASKS)
    n_partitions = max(
        target_parallelism, math.ceil(n_examples / _MAX_ROWS_PER_TASK), 1
    )
    weighted_df = train_df.groupBy(*columns).agg(
        *named_columns(weight="double(count(*))", place=hash_expr)
    )
    sorted_df = weighted_df.repartition(n_partitions, "place").sortWithinPartitions(
        "place", *columns
    )
    return checkpoint(sorted_df.drop("place")), n_rows, mean_price
