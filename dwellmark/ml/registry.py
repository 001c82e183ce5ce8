"""Registry of saved price models, keyed by name and version."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel

from dwellmark.ml.models import Candidate, PriceModel
from dwellmark.storage.files import Journal
from dwellmark.storage.tables import Zone

SALE_PRICE_MODEL = "sale_price"


class ModelNotFoundError(LookupError):
    """Raised when no model is registered under the requested name and version."""


@dataclass(frozen=True)
class ModelVersions:
    """The versions of one named model, numbered from 1. Saved versions are immutable."""

    zone: Zone
    name: str = SALE_PRICE_MODEL

    def save(self, model: PriceModel, notes: Mapping[str, Any] | None = None) -> int:
        """Save a model and optional notes as the next version, registering it only once the write completes."""
        folder = f"fit-{uuid.uuid4().hex[:12]}"
        model.stages.save(f"{self._root}/{folder}")
        version = self.latest() + 1
        metadata = {
            "folder": folder,
            "candidate": model.candidate._asdict(),
            "train_rows": model.train_rows,
            "mean_price": model.mean_price,
            "notes": dict(notes or {}),
        }
        self._versions.add(version, metadata)
        return version

    def load(self, version: int) -> PriceModel:
        """Load a model version for scoring."""
        metadata = self._description(version)
        pipeline_model = PipelineModel.load(f"{self._root}/{metadata['folder']}")
        candidate = Candidate(**metadata["candidate"])
        return PriceModel(
            pipeline_model, candidate, metadata["train_rows"], metadata["mean_price"]
        )

    def notes(self, version: int) -> dict[str, Any]:
        """Return the notes saved with a version."""
        return self._description(version)["notes"]

    def latest(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        return self._versions.last_number()

    def promote(self, version: int) -> None:
        """Make a version the current one."""
        self._description(version)
        if self.current() != version:
            self._promotions.add(
                self._promotions.last_number() + 1, {"version": version}
            )

    def current(self) -> int | None:
        """Return the most recently promoted version, if any."""
        last_promotion = self._promotions.last_number()
        return (
            self._promotions.read(last_promotion)["version"] if last_promotion else None
        )

    @property
    def _root(self) -> str:
        return f"{self.zone.root}/{self.name}"

    @property
    def _versions(self) -> Journal:
        return Journal(self.zone.spark, f"{self._root}/_versions")

    @property
    def _promotions(self) -> Journal:
        return Journal(self.zone.spark, f"{self._root}/_promotions")

    def _description(self, version: int) -> dict[str, Any]:
        if version not in range(1, self.latest() + 1):
            raise ModelNotFoundError(
                f"{self.zone.root} has no version {version} of model {self.name}"
            )
        return self._versions.read(version)
