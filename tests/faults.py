"""Fault injection that simulates executor loss in running jobs."""

from contextlib import contextmanager
from threading import Event, Thread


@contextmanager
def losing_shuffle_files(spark):
    """Unregister all shuffle outputs whenever a Spark job starts. Assert on exit that a stage was retried."""
    tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    affected_job_ids, stop_event = set(), Event()

    def inject_faults():
        while not stop_event.wait(0.002):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                affected_job_ids.update(new_job_ids)

    thread = Thread(target=inject_faults)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    jobs = filter(None, map(tracker.getJobInfo, affected_job_ids))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert any(stage.currentAttemptId > 0 for stage in stages)
