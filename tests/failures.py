"""Simulate worker failure by making the scheduler discard shuffle output while a job runs."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Event

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_POLL_SECONDS = 0.001


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[list[int]]:
    """Invalidate all shuffle output by reporting the only worker as lost each time a Spark job starts.

    Yields a list that is populated on exit with the IDs of the retried stages.
    """
    context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    retried_stages = []
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()
    first_stage_id = scheduler.nextStageId()

    def inject_worker_failures(n_jobs: int) -> None:
        while not stop_event.wait(_POLL_SECONDS):
            if n_jobs < (n_started := scheduler.numTotalJobs()):
                scheduler.workerRemoved("worker", host, "lost for a test")
                n_jobs = n_started

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_failures, scheduler.numTotalJobs())
        try:
            yield retried_stages
        finally:
            stop_event.set()
        future.result()
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, scheduler.nextStageId()):
        with suppress(Py4JJavaError):
            if context.statusStore().lastStageAttempt(stage_id).attemptId():
                retried_stages.append(stage_id)
