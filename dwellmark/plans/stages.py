"""Orchestrate the three pipeline stages: landed data -> formatted zone -> feature table -> registered model.

Each stage reads only the previous stage's persisted output and tags its own output with the run ID.
Restarting a run with the same ID therefore skips completed stages.
"""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from dwellmark.functions.sql import literal, named_columns
from dwellmark.ml.dataset import BY_LISTING
from dwellmark.ml.models import FOREST, TREE, Candidate
from dwellmark.ml.registry import ModelVersions
from dwellmark.ml.tuning import PARAM_GRID
from dwellmark.plans.features import (
    CITY_SCOPE,
    Scope,
    build_feature_table,
    feature_table,
)
from dwellmark.plans.formatted_zone import (
    FORMATTED_TABLES,
    build_formatted_zone,
    new_run_id,
)
from dwellmark.plans.training import is_run_recorded, run_table, train_price_model
from dwellmark.sources.landing import Landing
from dwellmark.storage.tables import Zone

log = logging.getLogger(__name__)

STAGES = ("format", "features", "train")


@dataclass(frozen=True)
class Lake:
    """The data lake zones that store each stage's output."""

    formatted: Zone
    exploitation: Zone
    models: Zone

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Lake":
        """Return a lake with the default layout: one directory per zone under ``root``."""
        return cls(
            *(
                Zone(spark, f"{root}/{name}")
                for name in ("formatted", "exploitation", "models")
            )
        )


@dataclass(frozen=True)
class PipelineRun:
    """A single, resumable run of the pipeline."""

    landing: Landing
    lake: Lake
    run_id: str = field(default_factory=new_run_id)
    scope: Scope = CITY_SCOPE
    grid: Sequence[Candidate] = PARAM_GRID
    split_rule: str = BY_LISTING

    def execute(self, stages: Sequence[str] = STAGES) -> None:
        """Run the given stages, skipping completed ones. A stage fails if its input is incomplete."""
        for stage in sorted(stages, key=STAGES.index):
            if self.is_finished(stage):
                log.info("run %s: stage %s is already finished", self.run_id, stage)
                continue
            log.info("run %s: stage %s started", self.run_id, stage)
            start_time = time.monotonic()
            try:
                self._execute(stage)
            except Exception:
                log.exception("run %s: stage %s failed", self.run_id, stage)
                raise
            elapsed_seconds = time.monotonic() - start_time
            log.info(
                "run %s: stage %s ended after %.1f s",
                self.run_id,
                stage,
                elapsed_seconds,
            )

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage's stored output is complete and belongs to this run."""
        if stage == "train":
            return is_run_recorded(ModelVersions(self.lake.models), self.run_id)
        if stage == "features":
            tables = [feature_table(self.lake.exploitation)]
        else:
            tables = [self.lake.formatted.table(name) for name in FORMATTED_TABLES]
        return all(table.marks().get("run_id") == self.run_id for table in tables)

    def summary(self) -> DataFrame:
        """Return a single row with table row counts and this run's training results."""
        runs = run_table(ModelVersions(self.lake.models)).read()
        count_sources = {
            "listing_rows": self.lake.formatted.table("listings").read(),
            "income_rows": self.lake.formatted.table("income").read(),
            "incident_rows": self.lake.formatted.table("incidents").read(),
            "lookup_rows": self.lake.formatted.table("lookups").read(),
            "feature_rows": feature_table(self.lake.exploitation).read(),
            "recorded_runs": runs.filter("selected"),
        }
        forest_filter, tree_filter = (
            f"FILTER (WHERE model = '{model}')" for model in (FOREST, TREE)
        )
        run_results = runs.filter(f"run_id = {literal(self.run_id)}").select(
            *named_columns(
                rf_num_trees=f"max(num_trees) {forest_filter}",
                rf_max_depth=f"max(max_depth) {forest_filter}",
                rf_rmse=f"max(test_rmse) {forest_filter}",
                dt_max_depth=f"max(max_depth) {tree_filter}",
                dt_rmse=f"max(test_rmse) {tree_filter}",
                best_model="max(model) FILTER (WHERE selected)",
            )
        )
        counts = (
            df.selectExpr("count(*)").scalar().alias(name)
            for name, df in count_sources.items()
        )
        return run_results.select(*counts, "*")

    def _execute(self, stage: str) -> None:
        lake = self.lake
        if stage == "format":
            build_formatted_zone(self.landing, lake.formatted, self.run_id)
        elif stage == "features":
            build_feature_table(
                lake.formatted, lake.exploitation, self.scope, self.run_id
            )
        else:
            train_price_model(
                lake.exploitation,
                ModelVersions(lake.models),
                self.run_id,
                self.grid,
                self.split_rule,
            )
