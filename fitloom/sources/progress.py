"""Completion markers for study stages and checkpoints for iterative fits, used to resume interrupted runs."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from fitloom import storage
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import compute_file_fingerprint

log = logging.getLogger(__name__)


def run_stage(
    output: OutputFolder,
    name: str,
    inputs: object,
    action: Callable[[], object],
    writes: Sequence[str] = (),
) -> None:
    """Run a stage unless its last run in this folder completed with the same ``inputs`` and its files are unchanged.

    ``inputs`` describes all of the stage's dependencies, direct or through upstream stages.
    ``writes`` names the outputs whose files must be unchanged for the stage to be skipped.
    """
    spark = output.spark
    marker_path = f"{output.path('finished_stages')}/{name}"

    def compute_digest() -> bytes:
        fingerprints = [
            storage.exists(spark, path) and compute_file_fingerprint(spark, path)
            for path in map(output.path, writes)
        ]
        return hashlib.sha256(
            "".join(map(repr, [inputs, *fingerprints])).encode()
        ).digest()

    if (
        storage.exists(spark, marker_path)
        and storage.read_bytes(spark, marker_path) == compute_digest()
    ):
        log.info("stage %s is up to date", name)
        return
    log.info("running stage %s", name)
    storage.write_bytes(spark, marker_path, b"")
    action()
    storage.write_bytes(spark, marker_path, compute_digest())


class StepCheckpoint(NamedTuple):
    """A step number and the small state checkpointed with it."""

    step: int
    state: Any


class CheckpointStore:
    """Checkpoints for one fit, each a small JSON state file and an optional table.

    ``fingerprint`` identifies the fit's input and settings. Each fingerprint gets its own folder,
    so a changed job starts from scratch instead of resuming from incompatible checkpoints.
    """

    def __init__(self, output: OutputFolder, name: str, fingerprint: str) -> None:
        self.spark = output.spark
        digest = hashlib.sha256(fingerprint.encode()).hexdigest()[:16]
        self._folder = OutputFolder(output.spark, f"{output.path(name)}/{digest}")

    def path(self, name: str) -> str:
        """Return a path for auxiliary files inside this fit's checkpoint folder."""
        return self._folder.path(name)

    def save(self, step: int, state: Any, table: DataFrame | None = None) -> None:
        """Checkpoint a step. An empty marker file, written last, commits the checkpoint."""
        if table is not None:
            self._folder.write_table(f"table-{step:08d}", table)
        storage.write_bytes(
            self.spark,
            self._folder.path(f"state-{step:08d}.json"),
            json.dumps(state).encode(),
        )
        storage.write_bytes(self.spark, self._folder.path(f"saved-{step:08d}"), b"")

    def latest(self) -> StepCheckpoint | None:
        """Return the latest committed checkpoint, if any."""
        markers = storage.list_names(self.spark, self._folder.root, "saved-")
        if not markers:
            return None
        step = int(markers[-1].removeprefix("saved-"))
        return StepCheckpoint(
            step,
            json.loads(
                storage.read_bytes(
                    self.spark, self._folder.path(f"state-{step:08d}.json")
                )
            ),
        )

    def table(self, step: int) -> DataFrame:
        """Read the table checkpointed at ``step``."""
        return self._folder.read_table(f"table-{step:08d}")
