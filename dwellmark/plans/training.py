"""Third pipeline stage: price model selection, persistence, run tracking and scoring."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from dwellmark.functions.sql import assign, literal
from dwellmark.ml.dataset import BY_LISTING, FEATURES, LABEL, to_train_test, with_split
from dwellmark.ml.evaluation import evaluate_model
from dwellmark.ml.models import TREE, Candidate, PriceModel, TrainingSet
from dwellmark.ml.registry import ModelVersions
from dwellmark.ml.tuning import PARAM_GRID, best_per_family, cross_validate, mean_errors
from dwellmark.parallel import run_concurrently
from dwellmark.plans.features import feature_table
from dwellmark.plans.formatted_zone import new_run_id
from dwellmark.reports import create_report_df
from dwellmark.storage.tables import Table, Zone
from dwellmark.storage.workspace import staged

log = logging.getLogger(__name__)

RUN_SCHEMA = """
    model string, num_trees int, max_depth int, train_rows bigint, test_rows bigint,
    incomplete_rows bigint, validation_rmse double, test_rmse double, baseline_rmse double,
    selected boolean, version int"""


def run_table(registry: ModelVersions) -> Table:
    """Return the run history table: one row per run and model, with hyperparameters and metrics."""
    return registry.zone.table(f"{registry.name}_runs")


def is_run_recorded(registry: ModelVersions, run_id: str) -> bool:
    """Return whether a run is in the run history. Runs are recorded last, so this implies completion."""
    runs = run_table(registry)
    return (
        runs.exists()
        and not runs.read().filter(f"run_id = {literal(run_id)}").isEmpty()
    )


def train_price_model(
    exploitation_zone: Zone,
    registry: ModelVersions,
    run_id: str | None = None,
    param_grid: Sequence[Candidate] = PARAM_GRID,
    split_rule: str = BY_LISTING,
) -> None:
    """Tune each model family on the stored feature table, save the best model and record the run.

    Families are compared on the test set, so the selected model's test error is slightly optimistic.
    Ties go to the decision tree.
    """
    run_id = run_id or new_run_id()
    table = feature_table(exploitation_zone)
    features_df = table.read()
    split_df = with_split(features_df, rule=split_rule).select(
        *FEATURES, LABEL, "side", "fold"
    )
    train_df, test_df = to_train_test(staged(split_df))
    training_set = TrainingSet.of(train_df)
    mean_cv_rmse = mean_errors(cross_validate(training_set, param_grid))

    def refit_and_evaluate(candidate: Candidate) -> tuple[PriceModel, dict[str, Any]]:
        model = training_set.fit(candidate)
        return model, {
            **_evaluate_model(model, test_df),
            "validation_rmse": mean_cv_rmse[candidate],
        }

    total_rows, *evaluated_models = run_concurrently(
        exploitation_zone.spark,
        features_df.count,
        *(partial(refit_and_evaluate, c) for c in best_per_family(mean_cv_rmse)),
    )
    best_model, best_result = min(
        evaluated_models,
        key=lambda pair: (pair[1]["test_rmse"], pair[1]["model"] != TREE),
    )
    incomplete_rows = total_rows - best_result["train_rows"] - best_result["test_rows"]
    log.info(
        "selected %s; %d incomplete rows were left out",
        best_model.candidate,
        incomplete_rows,
    )

    # Keep retries idempotent: a run interrupted after saving its model must not save it again.
    version = registry.latest()
    if not version or registry.notes(version).get("run_id") != run_id:
        version = registry.save(
            best_model,
            {"run_id": run_id, "floor_fill": table.marks().get("floor_fill")},
        )
    registry.promote(version)
    best_result.update(selected=True, version=version)
    _record_run(
        registry,
        run_id,
        [
            {**result, "incomplete_rows": incomplete_rows}
            for _, result in evaluated_models
        ],
    )


def promote_if_better(
    registry: ModelVersions, challenger_version: int, test_df: DataFrame
) -> int:
    """Promote the challenger if it has a lower test RMSE than the current version.

    Records both results and returns the version that is now current. Ties keep the current version.
    """

    def evaluate_version(version: int) -> dict[str, Any]:
        return {**_evaluate_model(registry.load(version), test_df), "version": version}

    versions = dict.fromkeys(
        [registry.current() or challenger_version, challenger_version]
    )
    results = run_concurrently(
        test_df.sparkSession,
        *(partial(evaluate_version, version) for version in versions),
    )
    best_result = min(results, key=lambda result: result["test_rmse"])
    best_result["selected"] = True
    registry.promote(best_result["version"])
    _record_run(registry, new_run_id(), results)
    return best_result["version"]


def score_features(
    features_df: DataFrame, registry: ModelVersions, version: int, zone: Zone
) -> Table:
    """Score feature rows with a saved model and overwrite the zone's ``scored_features`` table."""
    table = zone.table("scored_features", partition_by="year")
    table.overwrite(
        registry.load(version).score(features_df),
        {"model": registry.name, "version": version},
    )
    return table


def _evaluate_model(model: PriceModel, test_df: DataFrame) -> dict[str, Any]:
    metrics = evaluate_model(model, test_df).first()
    if not metrics.test_rows:
        raise ValueError("there are no test rows to compare models on")
    return {
        **model.candidate._asdict(),
        "train_rows": model.train_rows,
        "test_rows": metrics.test_rows,
        "test_rmse": metrics.rmse,
        "baseline_rmse": metrics.baseline_rmse,
        "selected": False,
    }


def _record_run(
    registry: ModelVersions, run_id: str, results: list[dict[str, Any]]
) -> None:
    results_df = create_report_df(registry.zone.spark, results, RUN_SCHEMA)
    run_df = assign(
        results_df, run_id=literal(run_id), recorded_at="current_timestamp()"
    )
    run_table(registry).append(run_df)
