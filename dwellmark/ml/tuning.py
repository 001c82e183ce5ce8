"""Hyperparameter tuning with cross-validation."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import chain
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame

from dwellmark.functions.sql import literal, named_columns
from dwellmark.ml.dataset import NUM_FOLDS, LABEL
from dwellmark.ml.encoding import encoder
from dwellmark.ml.models import (
    FOREST,
    PADDING_FOLD,
    TREE,
    Candidate,
    TrainingSet,
    max_concurrent_fits,
)
from dwellmark.ml.pruning import pruned_predictions
from dwellmark.parallel import run_concurrently
from dwellmark.storage.workspace import checkpoint

# Search grid: forests of 10 or 20 trees, and a maximum depth of 5 or 10 for both model families.
PARAM_GRID = (
    *(
        Candidate(FOREST, num_trees, depth)
        for num_trees in (10, 20)
        for depth in (5, 10)
    ),
    *(Candidate(TREE, 1, depth) for depth in (5, 10)),
)


class FoldScore(NamedTuple):
    """A candidate's validation error on one held-out fold after training on the others."""

    candidate: Candidate
    fold: int
    fit_rows: int
    held_rows: int
    baseline_rmse: float
    rmse: float


def cross_validate(
    training_set: TrainingSet, grid: Sequence[Candidate] = PARAM_GRID
) -> list[FoldScore]:
    """Score every candidate on every fold.

    Spark's ``CrossValidator`` reports only mean metrics and processes folds sequentially.
    Here all fits share one encoded copy of the data and run concurrently, slowest first. Each model
    family needs one fit per fold, as its smaller candidates are pruned from its largest; see ``pruning``.
    """
    encoded_df = encoder(training_set.indexer).transform(training_set.examples)
    vectors_df = checkpoint(
        encoded_df.select("features", LABEL, "weight", "fold")
    ).persist()
    try:
        return _score_folds(training_set, vectors_df, grid)
    finally:
        vectors_df.unpersist()


def _score_folds(
    training_set: TrainingSet, vectors_df: DataFrame, grid: Sequence[Candidate]
) -> list[FoldScore]:
    aggregates = named_columns(
        examples="count(*)", n="bigint(sum(weight))", total=f"sum(weight * {LABEL})"
    )
    fold_stats_df = vectors_df.groupBy("fold").agg(*aggregates)
    fold_stats = {
        row.fold: row for row in fold_stats_df.collect() if row.fold != PADDING_FOLD
    }
    if len(fold_stats) < NUM_FOLDS:
        raise ValueError(f"too few training listings to fill {NUM_FOLDS} folds")

    def score_fold(candidates: list[Candidate], fold: int) -> list[FoldScore]:
        n_train_rows = training_set.n_rows - fold_stats[fold].n
        train_mean = (
            sum(row.total for row in fold_stats.values() if row.fold != fold)
            / n_train_rows
        )
        largest_candidate = max(candidates)._replace(
            max_depth=max(candidate.max_depth for candidate in candidates)
        )
        regressor = training_set.fit_vectors(
            largest_candidate, vectors_df.filter(f"fold != {fold}")
        )
        holdout_df, prediction_exprs = pruned_predictions(
            regressor, vectors_df.filter(f"fold = {fold}"), candidates
        )
        baseline_rmse, *rmses = holdout_df.selectExpr(
            *map(_rmse_expr, [literal(train_mean), *prediction_exprs])
        ).first()
        return [
            FoldScore(
                candidate, fold, n_train_rows, fold_stats[fold].n, baseline_rmse, rmse
            )
            for candidate, rmse in zip(candidates, rmses, strict=True)
        ]

    grid_by_family = defaultdict(list)
    for candidate in sorted(
        grid, key=lambda c: (c.max_depth, c.num_trees), reverse=True
    ):
        grid_by_family[candidate.model].append(candidate)
    jobs = (
        partial(score_fold, candidates, fold)
        for candidates in grid_by_family.values()
        for fold in fold_stats
    )
    parallelism = max_concurrent_fits(sum(row.examples for row in fold_stats.values()))
    return sorted(
        chain.from_iterable(
            run_concurrently(vectors_df.sparkSession, *jobs, at_once=parallelism)
        )
    )


def mean_errors(scores: Sequence[FoldScore]) -> dict[Candidate, float]:
    """Return each candidate's mean RMSE across folds."""
    candidates = {score.candidate for score in scores}
    return {
        c: fmean(score.rmse for score in scores if score.candidate == c)
        for c in candidates
    }


def best_per_family(mean_rmse: dict[Candidate, float]) -> list[Candidate]:
    """Return the candidate with the lowest mean RMSE in each family, preferring the simpler one on a tie."""
    best: dict[str, Candidate] = {}
    for candidate in sorted(mean_rmse, key=lambda c: (mean_rmse[c], c)):
        best.setdefault(candidate.model, candidate)
    return list(best.values())


def _rmse_expr(prediction: str) -> str:
    return f"sqrt(sum(weight * pow({prediction} - {LABEL}, 2)) / sum(weight))"
