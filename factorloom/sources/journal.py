"""Progress checkpoints that let an interrupted job resume without losing or duplicating work.

Progress is stored as empty marker files, each created only after its step succeeds. Concurrent
writers to the same directory are not supported.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorloom.sources.folders import Folder, OwnFolder
from factorloom.sources.parquet import append_to_table

log = logging.getLogger(__name__)

_RECORDED = "recorded"


@dataclass(frozen=True)
class BatchJournal:
    """A journal of sequentially numbered pending batches and the steps completed for each."""

    folder: Folder
    retired: Folder

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> OwnFolder:
        """Write a batch. It is ignored until committed with ``record``."""
        latest_batch_id = max(
            (int(name.partition("-")[0]) for name in self.folder.names()), default=0
        )
        batch = self.folder.create_own(f"{latest_batch_id + 1:08d}")
        append_to_table(df, batch, partition_by)
        return batch

    def record(self, batch: Folder) -> None:
        self.mark([batch], _RECORDED)

    def batches(self, lacking: str | None = None) -> list[Folder]:
        """Return committed batches, oldest first, optionally only those yet to complete the step ``lacking``."""
        staged_batches = (self.folder / name for name in self.folder.names())
        return [
            b
            for b in staged_batches
            if self.has(b, _RECORDED) and not (lacking and self.has(b, lacking))
        ]

    def has(self, batch: Folder, step: str) -> bool:
        return (batch / f"_{step}").exists()

    def mark(self, batches: Sequence[Folder], step: str) -> None:
        for batch in batches:
            batch.touch(f"_{step}")

    def close(self, batch: Folder) -> None:
        """Delete a batch from the journal, or archive it to ``retired`` if an earlier run wrote it."""
        if owned_batch := batch.as_own():
            owned_batch.remove()
        else:
            self.folder.move_entries([batch.name], self.retired)


def run_resumable_steps(
    checkpoint_dir: Folder, fingerprint: str, steps: Mapping[str, Callable[[], object]]
) -> None:
    """Run steps in order, resuming from the first incomplete step if the last run was interrupted.

    ``fingerprint`` identifies the inputs and parameters. An interrupted run with a different
    fingerprint is not resumed, since its completed steps are stale.
    """
    markers = set(checkpoint_dir.names())
    run_ids = sorted({name.partition(".")[0] for name in markers})
    should_resume = (
        run_ids
        and run_ids[-1].endswith(f"-{fingerprint}")
        and f"{run_ids[-1]}.ended" not in markers
    )
    run_id = run_ids[-1] if should_resume else f"{len(run_ids):08d}-{fingerprint}"
    checkpoint_dir.touch(f"{run_id}.begun")
    for name, action in steps.items():
        if f"{run_id}.{name}" in markers:
            log.info("step %s was finished before the stop", name)
            continue
        action()
        checkpoint_dir.touch(f"{run_id}.{name}")
    checkpoint_dir.touch(f"{run_id}.ended")
