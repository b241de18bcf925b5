"""Recovery drill: crash the changelog job before its checkpoint commit, then restart it."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from reeltally.sources.folders import Workspace
from reeltally.streaming.replay import Replay
from reeltally.streaming.update_jobs import ChangelogJob


class _CrashingJob(ChangelogJob):
    """Fails after writing a batch's output, but before Spark commits it to the checkpoint."""

    crashed = False

    def process(self, batch_df, batch_id, workspace):
        super().process(batch_df, batch_id, workspace)
        self.crashed = True
        raise RuntimeError(f"recovery drill: planned stop in batch {batch_id}")


def run_recovery_drill(
    ratings: DataFrame,
    catalogue: DataFrame,
    output_dir: str,
    state_dir: str,
    crash_at: int = 1,
) -> ChangelogJob:
    """Replay the ratings, injecting a crash at step ``crash_at``, and return the completed job.

    Each replay step runs in a new job instance, which must recover from persisted state alone.
    """
    job_args = (catalogue, output_dir, state_dir)
    with Workspace(ratings.sparkSession) as workspace:
        replay = Replay(ratings, ["seq"], workspace, min_deliveries=crash_at + 2)
        for step in replay.deliveries():
            if step == crash_at:
                _run_until_crash(_CrashingJob(*job_args), replay.stream)
            ChangelogJob(*job_args).catch_up(replay.stream)
    return ChangelogJob(*job_args)


def _run_until_crash(job: _CrashingJob, stream_df: DataFrame) -> None:
    try:
        job.catch_up(stream_df)
    except StreamingQueryException:
        if not job.crashed:
            raise
