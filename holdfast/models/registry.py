"""Versioned storage for the churn model, with a decision log that tracks the active version."""

from typing import Any

from pyspark.sql import SparkSession

from holdfast.models.churn import ChurnModel
from holdfast.sources import files


class ModelRegistry:
    """An append-only registry of model versions and activation decisions.

    A decision is written only after its version is fully saved, so the latest readable decision
    points to a complete model even if a job fails midway.
    """

    def __init__(self, spark: SparkSession, registry_dir: str) -> None:
        self._spark = spark
        self._versions = files.join(registry_dir, "versions")
        self._decisions = files.join(registry_dir, "decisions")

    def add(self, model: ChurnModel) -> int:
        """Save a model as a new version without activating it, and return the version number."""
        version = max(self._numbers(self._versions), default=0) + 1
        model.save(self._spark, self.folder_of(version))
        return version

    def folder_of(self, version: int) -> str:
        """Return a version's directory, which can be passed to any job as ``model_dir``."""
        return files.join(self._versions, str(version))

    def load(self, version: int) -> ChurnModel:
        """Load a version, whether or not it is active."""
        return ChurnModel.load(self._spark, self.folder_of(version))

    def use(self, version: int, **metadata: Any) -> None:
        """Record a decision to activate a version or keep it active."""
        decision_id = max(self._numbers(self._decisions), default=0) + 1
        path = files.join(self._decisions, f"{decision_id}.json")
        files.write_json(self._spark, path, {"version_in_use": version, **metadata})

    def version_in_use(self) -> int | None:
        """Return the active version from the latest readable decision, or None if there is none."""
        for decision_id in sorted(self._numbers(self._decisions), reverse=True):
            decision = files.read_json(
                self._spark, files.join(self._decisions, f"{decision_id}.json")
            )
            if decision:
                return decision["version_in_use"]
        return None

    def _numbers(self, directory: str) -> list[int]:
        stems = (
            name.removesuffix(".json")
            for name in files.list_names(self._spark, directory)
        )
        return [int(stem) for stem in stems if stem.isdecimal()]
