"""Model registry: saved classifier versions, the live version, and the promotion history."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from outreach.model.classifier import ChannelModel, ModelNotTrainedError, read_manifest
from outreach.sources.storage import read_versioned_json, write_versioned_json


class PromotionDecision(NamedTuple):
    """Result of evaluating a candidate against the live version on one month of labels."""

    label_month: str
    live_version: str
    candidate_version: str
    n_train: int
    n_evaluated: int
    live_hits: int
    candidate_hits: int

    @property
    def promoted(self) -> bool:
        """Whether the candidate won. A tie keeps the live version, as any change carries risk."""
        return self.candidate_hits > self.live_hits


@dataclass(frozen=True)
class ModelRegistry:
    """A directory of immutable model versions. Assumes a single writer at a time.

    A promotion decision and the resulting live version are written atomically.
    """

    spark: SparkSession
    folder: str

    def has(self, version: str) -> bool:
        """Return whether `version` has been fully saved."""
        try:
            return bool(self.manifest(version))
        except ModelNotTrainedError:
            return False

    def manifest(self, version: str) -> dict:
        return read_manifest(self.spark, self._path(version))

    def save(self, version: str, model: ChannelModel) -> None:
        if self.has(version):
            raise FileExistsError(f"{self.folder} already has a version {version}")
        model.save(self.spark, self._path(version))

    def load(self, version: str | None = None) -> ChannelModel:
        """Load the given version, defaulting to the live one."""
        version = version or self.live_version()
        if version is None:
            raise ModelNotTrainedError(f"No version in {self.folder} is live yet")
        return ChannelModel.load(self.spark, self._path(version))

    def live_version(self) -> str | None:
        return self._state()["live"]

    def decisions(self) -> list[PromotionDecision]:
        return [PromotionDecision(**entry) for entry in self._state()["decisions"]]

    def put_live(self, version: str) -> None:
        """Set the live version without evaluation, for an initial deployment or a rollback."""
        self._store({**self._state(), "live": version})

    def record(self, decision: PromotionDecision) -> None:
        """Append a decision to the history and make the winning version live."""
        winner = (
            decision.candidate_version if decision.promoted else decision.live_version
        )
        decisions = [*self._state()["decisions"], decision._asdict()]
        self._store({"live": winner, "decisions": decisions})

    def _store(self, state: Mapping) -> None:
        if not self.has(state["live"]):
            raise ModelNotTrainedError(
                f"Version {state['live']} is not saved, and cannot go live"
            )
        write_versioned_json(self.spark, f"{self.folder}/_registry", state)

    def _state(self) -> dict:
        state = read_versioned_json(self.spark, f"{self.folder}/_registry")
        return state or {"live": None, "decisions": []}

    def _path(self, version: str) -> str:
        return f"{self.folder}/versions/{version}"
