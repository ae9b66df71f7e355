"""Fault injection helpers that simulate executor loss in a local Spark session."""

import threading
from contextlib import contextmanager


@contextmanager
def losing_shuffles(spark, every_seconds=0.05):
    """Invalidate all shuffle output once per job to force recomputation. Yields the set of affected job IDs."""
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss():
        while not stop_event.wait(every_seconds):
            active_job_ids = set(sc.statusTracker().getActiveJobsIds())
            if active_job_ids and active_job_ids.isdisjoint(affected_job_ids):
                affected_job_ids.update(active_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


def retried_stages(spark, job_ids):
    """Return the stages of the given jobs that were attempted more than once."""
    tracker = spark.sparkContext.statusTracker()
    stages = (
        tracker.getStageInfo(stage_id)
        for job in map(tracker.getJobInfo, job_ids)
        if job
        for stage_id in job.stageIds
    )
    return [stage for stage in stages if stage and stage.currentAttemptId > 0]
