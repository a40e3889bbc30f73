"""Training checkpoints containing the model parameters, optimiser state and learning curve."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import SparkSession

from kinoptic.models.adam import Adam
from kinoptic.models.network import Network
from kinoptic.models.weights import load_tensors, save_tensors
from kinoptic.sources.storage import VersionedFolder, read_json, write_json

MAX_IMAGE_CHECKPOINTS = 10
MAX_SEQUENCE_CHECKPOINTS = 5
_ADAM_MOMENT_KEYS = ("adam/first", "adam/second")


@dataclass
class TrainingState:
    """The state needed to resume training.

    ``identity`` is a fingerprint of the training data and settings. ``history`` is the learning curve up to
    ``step``, and ``tally`` holds the running sums for the steps since its last entry.
    """

    adam: Adam
    identity: str
    history: list[dict] = field(default_factory=list)
    step: int = 0
    tally: list[float] = field(default_factory=lambda: [0.0] * 3)


class CheckpointManager:
    """Save and restore the checkpoints of one run. Each launch retains its latest ``keep`` checkpoints.

    The learning curve is saved with the parameters, so steps replayed after a restart are logged only once.
    Scoring jobs can load the network directly from any checkpoint directory.
    """

    def __init__(self, spark: SparkSession, path: str, network: Network, keep: int):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._network = network
        self._keep = keep

    def latest(self) -> str | None:
        """Return the path of the latest complete checkpoint, or None if there is none."""
        return self._folder.latest()

    def save(self, state: TrainingState) -> None:
        """Write a checkpoint, then prune this launch's oldest checkpoints beyond the retention limit."""
        adam = state.adam
        tensors = self._network.unpack(adam.values) | dict(
            zip(_ADAM_MOMENT_KEYS, (adam.first, adam.second))
        )
        metadata = {
            key: value for key, value in vars(state).items() if key != "adam"
        } | {"n_updates": adam.n_updates}
        with self._folder.new_version() as path:
            save_tensors(self._spark, path, self._network.name, tensors)
            write_json(self._spark, f"{path}/progress.json", metadata)
        self._folder.prune(self._keep)

    def restore(self, identity: str, dtype: type = np.float32) -> TrainingState | None:
        """Load the latest complete checkpoint, or return None if it is missing or its ``identity`` differs."""
        path = self.latest()
        saved = read_json(self._spark, f"{path}/progress.json") if path else {}
        if saved.get("identity") != identity:
            return None
        shapes = self._network.shapes() | dict.fromkeys(
            _ADAM_MOMENT_KEYS, (self._network.size,)
        )
        tensors = load_tensors(self._spark, path, self._network.name, shapes, dtype)
        adam = Adam(
            self._network.pack(tensors),
            *(tensors[name] for name in _ADAM_MOMENT_KEYS),
            saved.pop("n_updates"),
        )
        return TrainingState(adam, **saved)
